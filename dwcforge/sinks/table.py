"""Keyed table loads: conform to the target's columns and insert only absent keys.

The stored table is a Parquet directory that is only ever appended to. A load
keeps the first incoming row per key (by the given order), removes keys that
are already stored with a left anti-join, materialises that result with a
reliable checkpoint, and appends it. Because the anti-join runs against what is
stored at the time of the load, rerunning a load, or finishing one that
stopped after a partial append, adds exactly the rows still missing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from ..operators.frame import Columns, quoted
from ..operators.records import drop_duplicate_rows
from ..session import checkpoint_root

log = logging.getLogger(__name__)


def conform_to_table(df: DataFrame, target: StructType | DataFrame) -> DataFrame:
    """Keep only the columns the target has (exact names), in the input's order; NaN becomes null."""
    schema = target.schema if isinstance(target, DataFrame) else target
    wanted = {f.name for f in schema.fields}
    cols = Columns(df)
    out = []
    for n, t, typ in zip(cols.names, cols.temp, cols.types):
        if n not in wanted:
            continue
        c = F.col(t)
        if isinstance(typ, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(n))
    return cols.frame.select(*out)


def _shape_like(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; absent ones null, present ones cast."""
    cols = Columns(df)
    out = []
    for f in schema.fields:
        c = cols[f.name].cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType)
        out.append(c.alias(f.name))
    return cols.frame.select(*out)


@dataclass
class LoadReport:
    rows_in: int
    distinct_keys: int
    duplicates: int
    inserted: int


class ParquetTable:
    """A stored table kept as a Parquet folder that is only appended to."""

    #: Whether stored keys can be looked up without reading all of them.
    by_key = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __repr__(self) -> str:
        return f"ParquetTable({self.path})"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def keys(self, key: str, rows: DataFrame | None = None) -> DataFrame:
        """Stored keys, at least those that ``rows`` may have."""
        return self.read().select(F.col(quoted(key)).alias("__k"))

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)


class JdbcTable:
    """A stored table in a database reached over JDBC (for example MySQL).

    Only the key column is read back; rows are appended with ``write.jdbc`` in
    batches of ``batch_size`` statements per round trip. Give the table a
    unique key on the same column so the database also refuses duplicates.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 1000):
        self.spark, self.url, self.table = spark, url, table
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def __repr__(self) -> str:
        return f"JdbcTable({self.table})"

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def keys(self, key: str, rows: DataFrame | None = None) -> DataFrame:
        query = f"(SELECT {key} AS __k FROM {self.table}) stored_keys"
        return self.spark.read.jdbc(self.url, query, properties=self.properties)

    def append(self, rows: DataFrame) -> None:
        props = {**self.properties, "batchsize": str(self.batch_size)}
        rows.write.jdbc(self.url, self.table, mode="append", properties=props)


def insert_if_absent(
    spark: SparkSession,
    incoming: DataFrame,
    table: str | ParquetTable | JdbcTable,
    key: str,
    order: str | Sequence[str],
) -> LoadReport:
    """Append to the stored table the first incoming row of each key not stored yet.

    ``table`` is a Parquet folder path or a ``ParquetTable`` / ``KeyedTable`` / ``JdbcTable``.
    Loads into a ``KeyedTable`` read only the part of the store that their keys fall into.
    Stored rows are never changed. Keys compare exactly; null keys are not
    loaded. Incoming columns the table lacks are dropped and table columns the
    rows lack are null. Two jobs run: one materialises the rows to add with a
    reliable checkpoint while observing the key audit (rows in, distinct keys,
    null keys), the other appends them.
    """
    target = ParquetTable(spark, table) if isinstance(table, str) else table
    stored = target.read()
    k = F.col(quoted(key))
    seen_in, seen_keys = Observation("load_rows_in"), Observation("load_distinct_keys")
    counted = incoming.observe(seen_in, F.count(F.lit(1)).alias("rows"), F.count_if(k.isNull()).alias("null_keys"))
    firsts = drop_duplicate_rows(counted, key, order)
    firsts = firsts.observe(seen_keys, F.count_if(k.isNotNull()).alias("keys")).where(k.isNotNull())
    shaped = _shape_like(firsts, stored.schema)
    checkpoint_root(spark)
    if isinstance(target, ParquetTable) and target.by_key:
        shaped = shaped.checkpoint(eager=True)  # its keys are read first, to tell where to look
    absent = shaped.join(target.keys(key, shaped), k == F.col("__k"), "left_anti")
    # The anti-join reads the table being appended to: materialise it first.
    frozen = absent.checkpoint(eager=True)
    rows_in = int(seen_in.get["rows"])
    distinct = int(seen_keys.get["keys"])
    log.info(
        "load %r: %d rows in, %d distinct keys, %d duplicates (%d null keys)",
        target, rows_in, distinct, rows_in - distinct, int(seen_in.get["null_keys"]),
    )
    inserted = frozen.count()
    if inserted:
        target.append(frozen)
    log.info("load %r: %d rows inserted", target, inserted)
    return LoadReport(rows_in, distinct, rows_in - distinct, inserted)


def copy_table(source: DataFrame, table_path: str) -> None:
    """Create (or replace) a stored table at ``table_path`` from ``source``."""
    source.write.mode("overwrite").parquet(table_path)
