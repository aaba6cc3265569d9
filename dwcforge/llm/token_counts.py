"""Token counts of flat token files, which have no index, by their end-of-document ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import add_columns, written

BLOCK_BYTES = 1 << 20


def separator_scan(spark: SparkSession, path: str, end_id: int, width: int = 2) -> DataFrame:
    """Tokens per document of the flat files under ``path``.

    The files hold little-endian ids of ``width`` bytes, each document closed by
    ``end_id``. Returns ``path``, ``position`` (of the document in its file, from
    0) and ``n_tokens``, without the closing id. Ids after the last one count as a
    document that has not ended, if there are any. Empty files have no documents.

    Files are cut into blocks that are searched apart. A prefix scan over one row
    per block then tells each block how many documents came before it and where
    the last of them ended. A file may have 2 GB, Spark's limit for a value.
    """
    size = BLOCK_BYTES // width * width
    blocks = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter("length > 0")
    blocks = blocks.select(
        "path",
        (F.col("length") / width).cast("long").alias("length"),
        "content",
        F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block"),
    ).select("path", "length", "block", F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})").alias("ids"))

    def search(parts: list[bytes]) -> list[list]:
        return [[np.flatnonzero(np.frombuffer(p, dtype=f"<u{width}") == end_id) for p in parts]]

    found = add_columns(blocks, F.col("ids"), "ends array<long>", lambda: search, keep=["path", "length", "block"])
    found = written(found.withColumn("first", F.col("block") * (size // width)), "separators")

    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("first") + F.element_at("ends", -1)
    scanned = (
        found.select("path", "block", F.size("ends").alias("n"), F.when(F.size("ends") > 0, last).alias("last"))
        .select(
            "path", "block",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
            F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
            F.lead("block").over(order).isNull().alias("final"),
        )
    )
    stitched = found.join(scanned, ["path", "block"]).withColumn(
        "ends",
        F.expr("""
            concat(transform(ends, x -> x + first),
                   if(final and coalesce(try_element_at(ends, -1) + first, previous) < length - 1,
                      array(length), cast(array() as array<bigint>)))
        """),
    )
    lengths = F.expr("transform(ends, (x, i) -> x - if(i = 0, previous, ends[i - 1]) - 1)")
    return stitched.select("path", "documents", F.posexplode(lengths).alias("i", "n_tokens")).select(
        "path", (F.col("documents") + F.col("i")).alias("position"), "n_tokens"
    )
