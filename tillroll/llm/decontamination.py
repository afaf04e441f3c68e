"""Find benchmark passages in documents by Wu-Manber search over words.

Words play the part that characters have in the original algorithm. All
windows of one length share a table that maps each block of two words to the
distance from the block's last place in any window to the window's end. At a
place where that distance is not zero, no window can end, and the search jumps
ahead by it; most places of a text are never looked at. Where it is zero, the
bucket of windows ending in that block is compared word by word.
"""

from __future__ import annotations

import math

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import TextFunction, carried, column, map_texts

#: Words are runs of ASCII digits, ASCII letters (in lower case) and all characters beyond ASCII.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

HITS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WindowsOfOneLength:
    """The shift table and suffix buckets of all windows with the same number of words."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[str]]] = {}

    def add(self, window: list[bytes], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = b" ".join(window[end - self.block : end])
            self.shift[block] = min(self.shift.get(block, self.furthest), self.length - end)
        items = self.buckets.setdefault(block, {}).setdefault(b" ".join(window), [])
        if item not in items:
            items.append(item)

    def search(self, text: list[bytes], found: dict[str, list[list[int]]]) -> None:
        """Add to ``found``, per item, the merged [start, end) word ranges of its windows in ``text``."""
        length, shift, furthest, two = self.length, self.shift, self.furthest, self.block == 2
        end, n = length, len(text)
        while end <= n:
            block = text[end - 2] + b" " + text[end - 1] if two else text[end - 1]
            ahead = shift.get(block, furthest)
            if ahead:
                end += ahead
                continue
            for item in self.buckets[block].get(b" ".join(text[end - length : end]), ()):
                ranges = found.setdefault(item, [])
                if ranges and ranges[-1][1] >= end - length and ranges[-1][0] <= end - length:
                    ranges[-1][1] = max(end, ranges[-1][1])
                else:
                    ranges.append([end - length, end])
            end += 1


def build_tables(items: list[tuple[str, bytes]], window: int) -> list[WindowsOfOneLength]:
    tables: dict[int, WindowsOfOneLength] = {}
    for item, text in items:
        item_words = words(text)
        length = min(window, len(item_words))
        for i in range(len(item_words) - length + 1 if length else 0):
            tables.setdefault(length, WindowsOfOneLength(length)).add(item_words[i : i + length], item)
    return list(tables.values())


def _searcher(tables: Broadcast) -> TextFunction:
    def search(texts: list[bytes | None]) -> tuple[list[int], list[list[tuple[str, int, int]]]]:
        counts, hits = [], []
        for text in texts:
            text_words = words(text)
            found: dict[str, list[list[int]]] = {}
            for table in tables.value:
                table.search(text_words, found)
            counts.append(len(text_words))
            hits.append([{"item_id": k, "start": a, "end": b} for k, v in found.items() for a, b in v])
        return counts, hits

    return search


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_words: int = 250_000,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``hits``, the word ranges of each text that benchmark items occur in.

    A hit is any ``window`` consecutive words of an item, or a whole item of
    fewer words. ``hits`` has (item_id, start, end) with the ranges of one item
    merged. Benchmarks are searched for in blocks of about ``block_words``
    words, so that the tables sent to the executors stay small however many
    items there are; each further block is one more pass over the documents.

    Null and empty texts have no words and no hits. Items without words occur
    nowhere; equal items all count; a null item_id reads as an empty string.
    Repeated documents each get their own result. Input columns named
    ``n_words`` or ``hits`` are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(column(item_id).cast("string"), F.lit("")).alias("item"), column(item_text).alias("text")
    ).where("text is not null")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).first()["n"] or 0
    blocks = max(1, math.ceil(total / block_words))
    made = [T.StructField("n_words", T.LongType()), T.StructField("hits", HITS)]

    def block_search(i: int, source: DataFrame, names: list[str] | None) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        tables = spark.sparkContext.broadcast(build_tables([(r["item"], r["text"].encode()) for r in rows], window))
        return map_texts(source, text, lambda: _searcher(tables), made, names)

    if blocks == 1:
        return block_search(0, docs, keep)
    names = carried(docs, keep, ["n_words", "hits", "_key"])
    keyed = docs.withColumn("_key", F.sha2(column(text), 256))
    result = block_search(0, keyed, [*names, "_key"])
    more = [block_search(i, keyed.dropDuplicates(["_key"]), ["_key"]).where(F.size("hits") > 0) for i in range(1, blocks)]
    rest = more[0]
    for part in more[1:]:
        rest = rest.unionByName(part)
    rest = rest.groupBy("_key").agg(F.flatten(F.collect_list("hits")).alias("_rest"))
    return result.join(rest, "_key", "left").select(
        *[column(c) for c in names], "n_words", F.concat("hits", F.coalesce("_rest", F.array().cast(HITS))).alias("hits")
    )


def hit_words(hits: Column) -> Column:
    """Number of words that lie in at least one hit."""
    places = F.transform(hits, lambda h: F.sequence(h["start"], h["end"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a text's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
