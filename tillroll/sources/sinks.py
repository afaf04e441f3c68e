"""Writing tables: schema enforcement, overwrite semantics and table metadata.

A :class:`Warehouse` is a folder with one sub-folder per layer (raw, staging,
master, ...). Tables are Parquet, registered in the session catalog so their
metadata (owner, grain, version) can be read back with ``SHOW TBLPROPERTIES``.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import COLUMN_COMMENTS, DICTIONARY_DDL, TABLE_METADATA


#: Half of a row are hashed keys, which snappy, the default, can't shorten.
COMPRESSION = "zstd"


class SchemaMismatch(ValueError):
    """A DataFrame does not have the declared column names and types."""


def _plain(dtype: T.DataType) -> str:
    return dtype.simpleString()


def enforce_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Return ``df`` unchanged if its column names, order and types match ``declared``.

    Unlike ``DataFrame.to``, nothing is cast or added: a missing, extra, renamed
    or retyped column raises before anything is written.
    """
    got = [(f.name, _plain(f.dataType)) for f in df.schema.fields]
    want = [(f.name, _plain(f.dataType)) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{name}: schema differs from its declaration; missing {missing}, unexpected {extra}")
    return df


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Warehouse:
    """Tables of one build, under ``root``; ``prefix`` keeps catalog names apart."""

    spark: SparkSession
    root: str
    prefix: str = "tillroll"
    _catalog_lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        metadata: dict[str, str] | None = None,
        comments: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        mode: str = "overwrite",
    ) -> str:
        """Write ``df`` as table ``layer.name``, replacing its old contents.

        ``metadata`` is stored with the table and ``comments`` with its columns.
        """
        if comments:
            df = df.select(*[F.col(_quote(c)).alias(c, metadata={"comment": comments[c]} if c in comments else {}) for c in df.columns])
        db = self.database(layer)
        # Writes may run from several threads; catalog changes go one at a time.
        with self._catalog_lock:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}")
        writer = df.write.mode(mode).format("parquet").option("compression", COMPRESSION).option("path", self.path(layer, name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        table = f"{_quote(db)}.{_quote(name)}"
        writer.saveAsTable(table)
        if metadata:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(metadata.items()))
            with self._catalog_lock:
                self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
        return self.path(layer, name)

    def write_master(self, df: DataFrame, name: str) -> str:
        """Write a master table with its declared metadata and column descriptions."""
        return self.write(df, "master", name, metadata=TABLE_METADATA[name], comments=COLUMN_COMMENTS[name])

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def table_properties(self, layer: str, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.database(layer))}.{_quote(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def dictionary(self, layer: str, names: list[str]) -> DataFrame:
        """Every column of the named tables, with what the stored tables say about it and about themselves."""
        rows = []
        for name in names:
            about = self.table_properties(layer, name)
            columns = self.spark.table(f"{_quote(self.database(layer))}.{_quote(name)}").schema.fields
            rows += [
                (
                    name, i, c.name, _plain(c.dataType), c.metadata.get("comment"), about["tillroll.owner"],
                    about["tillroll.grain"], about["tillroll.contains_pii"] == "true", int(about["tillroll.version"]),
                )
                for i, c in enumerate(columns, 1)
            ]
        return self.spark.createDataFrame(rows, DICTIONARY_DDL)
