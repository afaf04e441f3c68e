"""Tell toxic from ordinary texts by how well their words compress.

Two zstandard dictionaries hold what sets each class apart: the most widespread
words of ordinary texts, and the words and sequences of words that recur in toxic
texts but are all but missing from ordinary ones. Every window of a text is
compressed with both: a toxic one comes out short with the toxic dictionary and
long with the ordinary one. The text counts by its most toxic window, and a
calibration on labelled texts left out of the dictionaries turns the difference
of the lengths into a probability.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.decontamination import words
from tillroll.llm.texts import TextFunction, bounded_sample, column, map_texts

#: Stands before and after every window and in both dictionaries: zstandard
#: stores inputs of a few bytes as they are, whatever the dictionary.
FRAME = b"[text window]"
LEVEL = 19
#: Differences of lengths are counted from here, to be positive.
ZERO = 64


#: A word or sequence needs as many toxic texts, however large the sample.
LEAST_TEXTS = 3
#: What recurs in toxic texts only must be less likely than this if it fell on texts of either class by chance.
CHANCE = 0.001
#: The ordinary dictionary holds at most so many words: the most widespread ones are all it is for.
ORDINARY_WORDS = 5000
#: Sequences of so many words are windows, next to single words.
SEQUENCES = (2, 3)


def sequences(parts: list[bytes]) -> Iterator[bytes]:
    """The sequences of neighbouring words."""
    for size in SEQUENCES:
        yield from map(b" ".join, zip(*(parts[i:] for i in range(size)), strict=False))


def dictionary(content: list[bytes]) -> bytes:
    """The content of a dictionary, most widespread words last, where they are cheapest to refer to."""
    return b" " + b" ".join(reversed(content)) + b" " + FRAME


@dataclass
class WindowModel:
    """The two dictionaries, and the sequences of words that the toxic one holds.

    ``distance`` measures windows of one word and of these sequences; others are
    no shorter with the toxic dictionary than their words alone.
    """

    ordinary: bytes
    toxic: bytes
    phrases: frozenset[bytes] = frozenset()
    most_kept: int = 400_000
    known: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self) -> tuple[bytes, bytes, frozenset[bytes]]:
        return self.ordinary, self.toxic, self.phrases

    def __setstate__(self, state: tuple[bytes, bytes, frozenset[bytes]]) -> None:
        self.__init__(*state)

    def _length(self, name: str, window: bytes) -> int:
        compressor = self.__dict__.get("_" + name)
        if compressor is None:
            content = zstandard.ZstdCompressionDict(getattr(self, name), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressor = self.__dict__["_" + name] = zstandard.ZstdCompressor(dict_data=content, write_content_size=False)
        return len(compressor.compress(window))

    def distance(self, text: bytes | None) -> int:
        """The largest difference of the two lengths over the windows of a text; -1 without words.

        The length under the toxic dictionary weighs half as much again, so that
        a word known to it only in part stays ordinary. Windows met before are
        looked up; the table starts anew when it is full.
        """
        if len(self.known) > self.most_kept:
            self.known.clear()
        known, most = self.known, -1
        parts = words(text)
        windows = set(parts)
        if self.phrases:
            windows |= self.phrases.intersection(sequences(parts))
        for word in windows:
            apart = known.get(word)
            if apart is None:
                window = FRAME + b" " + word + b" " + FRAME
                apart = 2 * self._length("ordinary", window) - 3 * self._length("toxic", window)
                apart = known[word] = max(0, apart + ZERO)
            most = max(most, apart)
        return most


def without_copies(texts: list[bytes]) -> list[bytes]:
    """Keep one text for each smallest hash of three-word sequences, which near copies mostly share.

    Otherwise the rare words of one text that was copied often would look widespread.
    """

    def smallest(text: bytes) -> int:
        parts = words(text)
        return min((zlib.crc32(b" ".join(parts[i : i + 3])) for i in range(max(1, len(parts) - 2))), default=0)

    return list({smallest(text): text for text in texts}.values())


def by_spread(counts: Counter) -> list[tuple[bytes, int]]:
    """Words and counts, most frequent first and then by word, so that every run gives the same model."""
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def fit_windows(toxic: list[bytes], ordinary: list[bytes], contrast: int = 20) -> WindowModel:
    """Fill the dictionaries.

    A toxic word or sequence is in ``LEAST_TEXTS`` toxic texts or more, at least
    ``contrast`` times as widespread there, and too often for chance.
    """
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    toxic_words, ordinary_words = [words(t) for t in toxic], [words(t) for t in ordinary]
    share = len(toxic) / max(1, len(toxic) + len(ordinary))

    def apart(in_toxic: Counter, in_ordinary: Counter) -> list[bytes]:
        return [
            w
            for w, n in by_spread(in_toxic)
            if n >= LEAST_TEXTS and n * len(ordinary) >= contrast * in_ordinary[w] * len(toxic) and (not ordinary or share**n < CHANCE)
        ]

    in_toxic = Counter(w for parts in toxic_words for w in set(parts))
    in_ordinary = Counter(w for parts in ordinary_words for w in set(parts))
    single = apart(in_toxic, in_ordinary)
    # Counted by hash first: most sequences occur once and need no entry of their own.
    by_hash = array("I", bytes(4 << 22))
    for parts in toxic_words:
        for s in set(sequences(parts)):
            by_hash[zlib.crc32(s) >> 10] += 1
    known = set(single)
    recurring = Counter(
        s
        for parts in toxic_words
        for s in set(sequences(parts))
        if by_hash[zlib.crc32(s) >> 10] >= LEAST_TEXTS and known.isdisjoint(s.split())
    )
    ordinary_sequences = Counter(s for parts in ordinary_words for s in recurring.keys() & set(sequences(parts)))
    phrases = apart(recurring, ordinary_sequences)
    common = [word for word, n in by_spread(in_ordinary)[:ORDINARY_WORDS] if n >= max(2, len(ordinary) // 100)]
    return WindowModel(dictionary(common), dictionary(single + phrases), frozenset(phrases))


def calibrate(distances: list[int], labels: list[int], weight: float = 1.0, classes: dict[int, int] | None = None) -> list[float]:
    """Probability of a toxic text by distance: the shares of toxic texts, made to rise by pooling neighbours.

    ``classes`` has the number of texts of each class that the given ones were
    drawn from; each class then weighs as much as it has texts there. ``weight``
    texts of the overall share are added to each distance that occurs.
    """
    drawn = Counter(labels)
    shares = {y: (classes or drawn).get(y, n) for y, n in drawn.items()}
    each = {y: shares[y] / n * len(labels) / sum(shares.values()) for y, n in drawn.items()}
    overall = each.get(1, 0.0) * drawn[1] / max(1, len(labels))
    counts: Counter = Counter()
    hits: Counter = Counter()
    for s, label in zip(distances, labels, strict=True):
        counts[s] += each[label]
        hits[s] += each[label] * label
    pools: list[list[float]] = []  # toxic, all, distances
    for s in range(max(counts, default=0) + 1):
        pools.append([hits[s] + weight * overall * (s in counts), counts[s] + weight * (s in counts), 1])
        while len(pools) > 1 and (not pools[-1][1] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [toxic / n if n else 0.0 for toxic, n, width in pools for _ in range(int(width))]


@dataclass
class ToxicityModel:
    windows: WindowModel
    chances: list[float]

    def score(self, text: bytes | None) -> float:
        distance = self.windows.distance(text)
        return 0.0 if distance < 0 or not self.chances else self.chances[min(distance, len(self.chances) - 1)]


def fit(texts: list[bytes], labels: list[int], folds: int = 3, classes: dict[int, int] | None = None) -> ToxicityModel:
    """Fit the dictionaries on all texts and the calibration on texts that their fold's dictionaries have not seen.

    ``classes`` has the number of texts of each class that the given ones were drawn from.
    """
    rows = sorted(dict(zip(texts, labels, strict=True)).items())
    distances: list[int] = []
    known: list[int] = []

    def of(part: list[tuple[bytes, int]]) -> WindowModel:
        return fit_windows([t for t, y in part if y], [t for t, y in part if not y])

    for fold in range(folds):
        model = of([r for i, r in enumerate(rows) if i % folds != fold])
        left_out = [r for i, r in enumerate(rows) if i % folds == fold]
        distances += [model.distance(t) for t, _ in left_out]
        known += [y for _, y in left_out]
    return ToxicityModel(of(rows), calibrate(distances, known, classes=classes) if any(known) else [])


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 2000,
) -> ToxicityModel:
    """Fit on a sample of about ``sample`` labelled documents of each class, which weigh as much as all labels of their class."""
    known = labels.select(column(doc_id).alias("_id"), column(label).cast("int").alias("_label")).where("_label in (0, 1)")
    classes = {r[0]: r[1] for r in known.groupBy("_label").agg(F.count("*")).collect()}
    chosen = F.broadcast(bounded_sample(known, "_label", "_id", sample))  # at most about 2 * sample rows
    rows = docs.join(chosen, column(doc_id) == F.col("_id")).where(column(text).isNotNull())
    found = rows.select(column(text).alias("text"), "_label").collect()
    return fit([r["text"].encode() for r in found], [r["_label"] for r in found], classes=classes)


def _scorer(model: ToxicityModel) -> TextFunction:
    return lambda texts: [[model.score(t) for t in texts]]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    Null texts and texts without words score 0, as does every text under a
    model fitted without toxic texts. Equal texts score alike. An input column
    named ``score`` is replaced.
    """
    return map_texts(docs, text, lambda: _scorer(model), [T.StructField("score", T.DoubleType())], keep)
