"""Remove lines and passages that occur earlier in the collection.

Texts are cut into lines and these into sentences. Every line counts as a whole,
however short. A sentence's digest covers its normalised words and, for a short
one, those after it up to a least number, so that everyday phrases in running
text do not count as repeats. Digests are grouped
over the whole collection; the earliest occurrence by document and place stays,
all others are cut out of their texts and listed with their original offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.decontamination import words
from tillroll.llm.texts import TextFunction, column, map_texts, mostly_among, written

UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?!\s|$)[^\n.!?]*)*[.!?]*")


def digest_of(parts: list[bytes], before: bytes = b"") -> int:
    digest = xxhash.xxh3_64_intdigest(before + b" ".join(parts))
    return digest - (1 << 64) if digest >> 63 else digest


def units(text: str, least_words: int) -> list[tuple[int, int, int, int, bool]]:
    """(start, end, number of words, digest, whether the text has it before) of each line and sentence.

    Sentences that fewer than ``least_words`` words begin with are left out.
    Lines are compared with lines only, and sentences with sentences.
    """
    found, lines = [], []
    line_end = -1
    for match in UNIT.finditer(text):
        parts = words(match[0].encode())
        if parts:
            start = match.start() + len(match[0]) - len(match[0].lstrip())
            found.append((start, match.end(), parts))
            if start > line_end:
                line_end = text.find("\n", start)
                line_end = len(text) if line_end < 0 else line_end
                lines.append((start, match.end(), list(parts)))
            else:
                lines[-1] = (lines[-1][0], match.end(), lines[-1][2] + parts)
    result = [(start, end, len(parts), digest_of(parts, b"\n")) for start, end, parts in lines]
    for i, (start, end, parts) in enumerate(found):
        following, covered = i + 1, list(parts)
        while len(covered) < least_words and following < len(found):
            covered += found[following][2][: least_words - len(covered)]
            following += 1
        if len(covered) >= least_words:
            result.append((start, end, len(parts), digest_of(covered)))
    seen: set[int] = set()
    return [(*unit, unit[3] in seen or seen.add(unit[3]) is not None) for unit in result]


def _cutter(least_words: int) -> TextFunction:
    names = ("start", "end", "words", "digest", "again")
    return lambda texts: [[[dict(zip(names, u, strict=True)) for u in units((t or b"").decode(), least_words)] for t in texts]]


def without_spans(text: str | None, spans: list[dict]) -> tuple[str | None, int, list[dict]]:
    """The text without the spans, the number of words cut out, and the spans by start.

    A span inside another is part of it. Spans with the same first document are
    taken as one where at most a line break or a space lies between them.
    """
    cut: list[dict] = []
    n_words, furthest = 0, 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"], s["first_doc_id"] is None, s["first_doc_id"])):
        if span["end"] <= furthest:
            continue
        furthest = span["end"]
        n_words += span["words"]
        if cut and span["start"] <= cut[-1]["end"] + 1 and span["first_doc_id"] == cut[-1]["first_doc_id"]:
            cut[-1]["end"] = furthest
        else:
            cut.append({"start": span["start"], "end": furthest, "first_doc_id": span["first_doc_id"]})
    if not cut:
        return text, 0, []
    starts, ends = [s["start"] for s in cut], [s["end"] for s in cut]
    return "".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)), n_words, cut


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())])
    kinds = {"text": pa.string(), "n_words": pa.int64(), "repeats": pa.list_(span)}
    for batch in batches:
        ids, texts, spans = batch.columns
        rows = [without_spans(t, s or []) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)]
        made = [pa.array([r[i] for r in rows], type=kind) for i, kind in enumerate(kinds.values())]
        yield pa.RecordBatch.from_arrays([ids, *made], names=["doc_id", *kinds])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 8) -> DataFrame:
    """(doc_id, text, n_words, repeats) of every document: its text without what it repeats, and what that was.

    ``repeats`` lists (start, end, first_doc_id) by start: the characters cut
    out of the original text, next to each other taken as one, and the document
    that first has them; ``n_words`` counts their words. The earliest occurrence
    is the one with the smallest document id, and in a document the first.
    Documents without an id repeat those that have one, but not each other. Rows
    with the same id are versions of one document and do not repeat each other.
    Null and empty texts repeat nothing. Bytes that are not UTF-8 become
    replacement characters.
    """
    unit = T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("words", T.IntegerType()),
            T.StructField("digest", T.LongType()),
            T.StructField("again", T.BooleanType()),
        ]
    )
    # Rows that share an id, or have none, are told apart by their texts.
    source = docs.select(column(doc_id).cast("long").alias("id"), F.make_valid_utf8(column(text)).alias("text")).withColumn("version", F.xxhash64("text"))
    cut = map_texts(source, "text", lambda: _cutter(least_words), [T.StructField("units", T.ArrayType(unit))], ["id", "version"])
    cut = written(cut, "units")
    all_units = cut.select("id", "version", F.inline("units"))
    firsts = all_units.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = written(firsts.select("digest", "first"), "repeated_digests")
    candidates = mostly_among(all_units, "digest", firsts.select(F.col("digest").alias("id")))
    repeated = candidates.join(firsts, "digest").where("again or id > first or (id is null and first is not null)")
    span = F.struct("start", "end", "words", F.coalesce("first", "id").alias("first_doc_id"))
    spans = repeated.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set(span).alias("spans"))
    joined = source.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    return joined.select("id", "text", "spans").mapInArrow(
        _cut_batches, "doc_id long, text string, n_words long, repeats array<struct<start:int,end:int,first_doc_id:long>>"
    )
