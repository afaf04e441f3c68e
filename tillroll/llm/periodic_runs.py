"""Finds stretches of words that repeat with a fixed period, such as looping output or pasted lines.

A run is a stretch whose words equal those one period earlier, at least two
periods long, that neither neighbouring word continues. Every run has a Lyndon
word as its root: the shortest stretch that is smaller than all its own
endings, in the order of the words' numbers or in the reverse order. For each
position that root reaches up to the next suffix that is smaller (greater), so
there are two candidates for each word. How far a candidate's period holds to
the right and to the left is read from suffix trees of the text and of its
reversal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import TextFunction, carried, map_texts

#: The least number of words in a run.
LEAST_WORDS = 12
#: Texts are worked on together until they have so many words.
GROUP_WORDS = 200_000


class SuffixTree:
    """Ukkonen's suffix tree of a sequence that ends with a number found nowhere else in it."""

    def __init__(self, text: list[int]):
        n, width = len(text), max(text, default=0) + 1
        begins, ends, links = [0], [0], [0]
        child: dict[int, int] = {}
        node = edge = length = rest = 0
        for i, symbol in enumerate(text):
            rest += 1
            unlinked = 0
            while rest:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begins)
                    begins.append(i)
                    ends.append(n)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                    unlinked = node
                else:
                    start = begins[below]
                    size = ends[below] - start
                    if length >= size:
                        edge += size
                        length -= size
                        node = below
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    middle = len(begins)
                    begins += (start, i)
                    ends += (start + length, n)
                    links += (0, 0)
                    child[key] = middle
                    child[middle * width + symbol] = middle + 1
                    begins[below] = start + length
                    child[middle * width + text[start + length]] = below
                    if unlinked:
                        links[unlinked] = middle
                    unlinked = middle
                rest -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - rest + 1
        self._tour(n, width, child, begins, ends)

    def _tour(self, n: int, width: int, child: dict[int, int], begins: list[int], ends: list[int]) -> None:
        """Visit the leaves in order; keep each suffix's place and the depth at which neighbouring leaves meet."""
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        first = np.searchsorted(keys[order] // width, np.arange(len(begins) + 1)).tolist()
        sizes = (np.array(ends) - np.array(begins)).tolist()
        depths, above = [0] * len(begins), [0] * len(begins)
        suffixes, meetings = [], []
        stack, meeting = [0], None
        while stack:
            node = stack.pop()
            if meeting is None:
                meeting = above[node]
            depth = depths[node]
            kids = below[first[node] : first[node + 1]]
            if kids:
                for k in kids:
                    depths[k] = depth + sizes[k]
                    above[k] = depth
                stack += kids
            else:
                suffixes.append(n - depth)
                meetings.append(meeting)
                meeting = None
        self.places = np.empty(n, np.int64)
        self.places[suffixes] = np.arange(n)
        # Least meeting depth of 1, 2, 4, ... neighbours: the depth of any two leaves' lowest common ancestor.
        self.least = [np.array(meetings, np.int32)]
        while 2 << (len(self.least) - 1) <= n:
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common_length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``i`` and at ``j`` (other places) have in common at their start."""
        a, b = self.places[i], self.places[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k) + 1])
        return found


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place, the next place with a smaller value; -1 without one."""
    found, open_places = [-1] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found, np.int64)


def runs_of(text: np.ndarray) -> np.ndarray:
    """All runs of two periods or more as rows of (start, length, period), in that order of columns.

    ``text`` ends with a number found nowhere else in it.
    """
    n = len(text) - 1
    forward = SuffixTree(text.tolist())
    backward = SuffixTree([*text[:n][::-1].tolist(), int(text[n])])
    found = []
    for places in (forward.places, -forward.places):
        j = next_smaller(places.tolist())
        i = np.nonzero(j >= 0)[0]
        j = j[i]
        right, left = forward.common_length(i, j), backward.common_length(n - i, n - j)
        runs = np.column_stack([i - left, j - i + left + right, j - i])
        found.append(runs[runs[:, 1] >= 2 * runs[:, 2]])
    return np.unique(np.concatenate(found), axis=0)


def repeating_parts(text: np.ndarray, size: int) -> np.ndarray:
    """Rows of (start, end) of stretches in which all ``size`` consecutive numbers stand at least twice.

    A run of twice ``size`` numbers or more lies wholly within one of them,
    because everything in it stands once more a period away.
    """
    at = np.arange(len(text) - size + 1)
    if not len(at):
        return np.empty((0, 2), np.int64)
    weights = np.random.default_rng(1).integers(1, 1 << 62, size, np.uint64) * np.uint64(2) + np.uint64(1)
    windows = sum(text[k : len(text) - size + 1 + k].astype(np.uint64) * w for k, w in enumerate(weights))
    part = np.zeros(len(at), np.uint64)
    while True:
        keys = windows[at] ^ (part * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        kept = at[twice]
        breaks = np.nonzero(np.diff(kept) > size)[0] + 1  # neighbouring windows without a gap between them form one part
        if len(kept) > 0.9 * len(at) or not len(kept):
            starts, ends = kept[np.r_[0, breaks]] if len(kept) else kept, kept[np.r_[breaks - 1, -1]] + size if len(kept) else kept
            return np.column_stack([starts, ends])
        part = np.zeros(len(kept), np.uint64)
        part[breaks] = 1
        at, part = kept, np.cumsum(part, dtype=np.uint64)


def find_in_group(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of each text of a group, as sorted rows of (start, length, period)."""
    numbers: dict[bytes, int] = {}
    coded = [[numbers.setdefault(w, len(numbers)) for w in words] for words in texts]
    ends = np.cumsum([len(c) + 1 for c in coded])
    # A number of its own ends each text, so that nothing repeats across texts.
    whole = np.concatenate([[*c, len(numbers) + k] for k, c in enumerate(coded)]).astype(np.int64)
    parts = repeating_parts(whole, least // 2)
    parts = parts[parts[:, 1] - parts[:, 0] >= least]
    if not len(parts):
        return [np.empty((0, 3), np.int64)] * len(texts)
    top = int(whole.max()) + 1
    joined = np.concatenate([x for k, (a, b) in enumerate(parts) for x in (whole[a:b], [top + k])])
    runs = runs_of(np.unique(joined, return_inverse=True)[1])
    runs = runs[runs[:, 1] >= least]
    sizes = parts[:, 1] - parts[:, 0] + 1
    offsets = np.cumsum(sizes) - sizes
    part = np.searchsorted(offsets, runs[:, 0], "right") - 1
    runs[:, 0] += parts[part, 0] - offsets[part]
    text = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= np.r_[0, ends][text]
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return np.split(runs[order], np.searchsorted(text[order], np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.nonzero(np.cumsum(steps[:-1]) == 0)[0]]
    return b" ".join(words)


def groups(texts: list[bytes | None], size: int) -> Iterator[list[list[bytes]]]:
    """The texts' words, some texts at a time."""
    group, n = [], 0
    for text in texts:
        group.append((text or b"").split())
        n += len(group[-1])
        if n >= size:
            yield group
            group, n = [], 0
    if group:
        yield group


def _searcher() -> TextFunction:
    def search(texts: list[bytes | None]) -> tuple[list, list]:
        runs, short = [], []
        for group in groups(texts, GROUP_WORDS):
            for words, found in zip(group, find_in_group(group), strict=True):
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found.tolist()])
                short.append(collapsed(words, found))
        return runs, short

    return search


def find_periodic_runs(df: DataFrame, text: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """Add ``runs``, the periodic runs of each text, and ``collapsed``, the text with one period of each.

    Words are what ASCII white space separates, numbered from 0. Runs have at
    least 12 words and two periods, and are sorted by start, then period. In
    ``collapsed`` single spaces join the words; a word goes if any run has it
    after its first period. Null and empty texts have no runs and an empty
    ``collapsed``. Every text is searched whole; memory grows with its
    repeating parts, by roughly 1 KB for each word of them. Repeated rows give
    equal results, an empty table an empty one, and columns named like the new
    ones are replaced.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    made = [T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.BinaryType())]
    found = map_texts(df, text, _searcher, made, keep)
    names = carried(df, keep, [f.name for f in made])
    return found.select(*[f"`{c}`" for c in names], "runs", F.col("collapsed").cast("string").alias("collapsed"))
