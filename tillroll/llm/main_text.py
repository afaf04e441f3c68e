"""Extract the main text of web pages with a conditional random field over their text blocks.

A page is cut into the blocks of text between its block-level tags. Each block
is described by the tags and names of the elements around it and by its text.
A linear-chain conditional random field, which also weighs whether neighbouring
blocks belong together, then labels the blocks of a page as main text or not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.labelled_pages import PAGES
from tillroll.llm.texts import TextFunction, map_texts

#: Elements without text for readers; all that they hold is left out.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
#: Silent elements whose content is no markup: only their own end tag ends them.
RAW = {tag: re.compile(rf"(?=</{tag}[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "iframe")}
#: Elements that belong to the running text and do not end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end where the next one of their group begins.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}
#: Elements that confine the siblings above.
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "nav", "header", "footer", "form", "body"}
#: A comment, or a tag with its attributes. A quote opens a value only right after ``=``; elsewhere the next ``>`` ends the tag.
TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[!?][^>]*+>""", re.DOTALL
)
#: Where a page ends within a tag.
CUT_SHORT = re.compile(r"<[a-zA-Z/!?]")
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


@dataclass
class _Element:
    """An open element; features and label take in those of the elements around it."""

    tag: str
    features: dict[str, None]
    main: bool


@dataclass
class _Page:
    """The blocks found so far, the open elements and the text since the last block ended."""

    blocks: list[Block] = field(default_factory=list)
    open: list[_Element] = field(default_factory=lambda: [_Element("", {}, False)])
    count: Counter[str] = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def end_block(self) -> None:
        text = " ".join("".join(map(unescape, self.parts)).split())
        if text:
            size = min(4, len(text).bit_length() // 2)
            shares = [f"size {size}", f"linked {round(2 * min(1.0, self.linked / len(text)))}", f"ends {text[-1] in '.!?:;”»'}"]
            self.blocks.append(Block(text, [*self.open[-1].features, *shares], self.open[-1].main))
        self.parts, self.linked = [], 0

    def close_from(self, i: int) -> None:
        self.count.subtract(element.tag for element in self.open[i:])
        del self.open[i:]

    def start(self, tag: str, attributes: str) -> None:
        group = SIBLINGS.get(tag, "").split()
        if any(self.count[t] for t in group):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in group:
                    self.close_from(i)
                    break
                if self.open[i].tag in SCOPES:
                    break
        if tag not in VOID:
            names = (n for _, value in NAMED.findall(attributes) for n in re.findall(r"[a-z]+", value.lower()))
            around = self.open[-1]
            new = [f for f in (f"in {tag}", *(f"named {n}" for n in names)) if f not in around.features]
            features = around.features | dict.fromkeys(new) if new else around.features
            main = True if "data-main" in attributes else False if "data-other" in attributes else around.main
            self.open.append(_Element(tag, features, main))
            self.count[tag] += 1

    def end(self, tag: str) -> None:
        if self.count[tag]:
            self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; white space within a block is one space."""
    page, place, links, silent = _Page(), 0, 0, ""
    last = html.rfind(">") + 1  # no tag ends after it
    while match := TAG.search(html, place, last):
        if not silent and match.start() > place:
            part = html[place : match.start()]
            page.parts.append(part)
            page.linked += len(part) if links else 0
        place = match.end()
        if match[0].startswith("<!--") and not match[0].endswith(">"):
            place = len(html)
        tag = (match[2] or "").lower()
        if not tag:
            continue
        closing = bool(match[1])
        if silent:
            silent = "" if closing and tag == silent else silent
        elif tag in SILENT:
            silent = "" if closing or match[3].endswith("/") else tag
            if silent in RAW:
                end = RAW[silent].search(html, place)
                place = end.start() if end else len(html)
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag == "br":
                page.parts.append(" ")
        else:
            page.end_block()
            links = 0
            page.end(tag) if closing else page.start(tag, match[3])
    if not silent:
        cut = CUT_SHORT.search(html, place)
        page.parts.append(html[place : cut.start() if cut else len(html)])
    page.end_block()
    return page.blocks


@dataclass
class BlockModel:
    """Weights for main text: of each feature, and of each (previous, next) pair of labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, main, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            score = sum(self.weights.get(f, 0.0) for f in block.features)
            from_out, from_main = (out + stay_out, out + enter), (main + leave, main + stay_in)
            if i == 0:
                from_out, from_main = (0.0, 0.0), (-1e9, -1e9)
            back.append((from_main[0] > from_out[0], from_main[1] > from_out[1]))
            out, main = max(from_out[0], from_main[0]), max(from_out[1], from_main[1]) + score
        labels, label = [], main > out
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return labels[::-1]


def fit(pages: Iterable[str] = PAGES, rounds: int = 100, rate: float = 0.3, momentum: float = 0.9, decay: float = 0.001) -> BlockModel:
    """Fit by gradient ascent with momentum on the likelihood of the labels ``data-main`` marks."""
    cut = [p for p in map(blocks, pages) if p]
    names = {f: i for i, f in enumerate(sorted({f for page in cut for b in page for f in b.features}))}
    rows = []
    for page in cut:
        x = np.zeros((len(page), len(names)))
        for i, b in enumerate(page):
            x[i, [names[f] for f in b.features]] = 1
        rows.append((x, np.array([b.main for b in page], int)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed, step_speed = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(rounds):
        slope, step_slope = -decay * weights, -decay * steps
        for x, y in rows:
            scores = np.stack([np.zeros(len(x)), x @ weights], axis=1)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for i in range(1, len(x)):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + steps, axis=0)
            for i in range(len(x) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(steps + scores[i + 1] + behind[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            slope += (y - np.exp(ahead + behind - total)[:, 1]) @ x / len(rows)
            for i in range(1, len(x)):
                chance = np.exp(ahead[i - 1][:, None] + steps + scores[i] + behind[i] - total)
                step_slope -= chance / len(rows)
                step_slope[y[i - 1], y[i]] += 1 / len(rows)
        speed, step_speed = momentum * speed + rate * slope, momentum * step_speed + rate * step_slope
        weights, steps = weights + speed, steps + step_speed
    return BlockModel({f: float(weights[i]) for f, i in names.items()}, steps)


def main_text(html: str, model: BlockModel) -> str:
    page = blocks(html)
    return "\n".join(b.text for b, main in zip(page, model.decode(page), strict=True) if main)


def _extractor(model: BlockModel) -> TextFunction:
    return lambda pages: [[main_text((p or b"").decode("utf-8", "replace"), model) for p in pages]]


def extract_main_text(
    pages: DataFrame, html: str = "html", model: BlockModel | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Add ``text``, the main text of each page: its blocks in order, one to a line.

    Character references are decoded. Null and empty pages, and pages without
    main text, give an empty text. An empty table gives an empty result, and
    repeated rows stay. Bytes that are not UTF-8 become replacement characters.
    An input column named ``text`` is replaced.
    """
    fitted = model or fit()
    return map_texts(pages, html, lambda: _extractor(fitted), [T.StructField("text", T.StringType())], keep)
