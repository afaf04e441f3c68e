"""Shared steps of the text operators: carried columns, per-text Python functions, written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.runtime import run_folder

#: Turns the UTF-8 texts of one batch into one sequence of values per new column.
TextFunction = Callable[[list[bytes | None]], Sequence[Sequence]]


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(df: DataFrame, keep: Iterable[str] | None, made: Iterable[str]) -> list[str]:
    """Names of the input columns that go on to the result.

    All columns if ``keep`` is None. A column whose name an operator gives to
    one of its own results (upper and lower case count as equal) is replaced.
    """
    taken = {name.lower() for name in made}
    return [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]


def map_texts(
    df: DataFrame,
    text: str,
    start: Callable[[], TextFunction],
    made: list[T.StructField],
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Add columns that a Python function computes from each row's text.

    ``start`` runs once per task and returns the function that gets the texts
    of one Arrow batch as UTF-8 bytes (None for null). No row moves between
    tasks, and a task holds one batch at a time.
    """
    names = carried(df, keep, [f.name for f in made])
    fields = [df.schema[c] for c in names]
    source = df.select(column(text).cast("binary").alias("_text_bytes"), *[column(c) for c in names])
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields] + made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in made]
        work = start()
        for batch in batches:
            values = work(batch.column(0).to_pylist())
            new = [pa.array(v, type=kind) for v, kind in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=[*names, *(f.name for f in made)])

    return source.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from the written rows, also after executors are lost.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, group: str, row_id: str, size: int) -> DataFrame:
    """About ``size`` rows of each group (all of a smaller one), picked by a hash of their id.

    For fitting models only. Groups are class labels: few, whatever the number of rows.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(column(group)).agg(F.count("*")).collect()}
    if not counts:
        return rows
    shares = F.create_map(*[x for g, n in counts.items() if g is not None for x in (F.lit(g), F.lit(size / n))] or [F.lit(""), F.lit(0.0)])
    place = F.pmod(F.xxhash64(column(row_id).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(column(group).isNotNull() & (place < F.element_at(shares, column(group))))


def mostly_among(rows: DataFrame, row_id: str, ids: DataFrame) -> DataFrame:
    """Leave out most rows whose id is not among ``ids``, without moving rows.

    The ids are marked in a bitmap of sixteen bits for each of them, 128 MB at
    most, by their hashes; a few other rows get through.
    """
    bits = 1 << min(30, max(15, (16 * ids.count()).bit_length()))

    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(bits))

    marks = (
        ids.select(place(F.col("id")).alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    )
    spot = F.bitmap_bit_position(place(column(row_id)))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(spot / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), spot % 8)) % 2 == 1
    joined = rows.join(F.broadcast(marks), F.bitmap_bucket_number(place(column(row_id))) == F.col("_bucket"))
    return joined.where(marked).drop("_bucket", "_marks")
