"""Random order for a corpus larger than memory, written as numbered shards.

Two passes: rows are scattered over buckets by a seeded hash, each bucket small
enough for memory; then every bucket is shuffled by itself and written. Read one
after another, the buckets are a random order of all rows. What is shuffled (by
Spark's ``shuffle``, a Fisher-Yates shuffle) are the places in a bucket; the rows
then take the places dealt to them, so no task holds a bucket's texts as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import quoted, shared_path, without, written

BUCKET_BYTES = 8 << 20


def shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` in random order under ``path`` and return the rows as read back.

    Adds ``shard`` (the folders of ``path``) and ``slot`` (place in the shard, from
    0 without gaps); columns of these names are replaced. Shards hold equal
    numbers of rows, or one more. Every row counts by itself: repeated rows, null
    and empty texts and null ids are dealt like any other.

    Rows are numbered once, in a written copy that all later steps read, so it does
    not matter how Spark splits the input then. A row's bucket depends on the seed
    and on its number, not on its values, so no value can fill a bucket. The same
    copy, seed and number of shuffle partitions give the same order.
    """
    spark = docs.sparkSession
    kept = F.struct(*without(docs, ["shard", "slot"])).alias("row")
    size = (F.coalesce(F.octet_length(quoted(text)), F.lit(0)) + 64).alias("size")
    numbered = written(docs.select(F.monotonically_increasing_id().alias("number"), size, kept), "numbered", compression="zstd")
    rows, total = numbered.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(buckets)).alias("bucket")

    # Place of each bucket's first row in the whole order; one row for each bucket.
    counts = numbered.select(bucket).groupBy("bucket").count()
    firsts = counts.select(
        "bucket", "count", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("first")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = firsts.repartition(tasks, "bucket").select(
        "bucket", "first", F.shuffle(F.sequence(F.lit(0), F.col("count").cast("int") - 1), seed).alias("places")
    )
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("number"))
    placed = (
        numbered.select(bucket, "number", "row").repartition(tasks, "bucket").withColumn("i", inside)
        .join(dealt.hint("merge"), "bucket")
        .select("row.*", (F.col("first") + F.element_at("places", F.col("i"))).alias("slot"))
    )
    # The first ``more`` shards have ``least + 1`` rows, the others ``least``.
    least, more = divmod(rows, shards)
    edge = more * (least + 1)
    place = F.col("slot")
    shard = F.when(place < edge, F.expr(f"slot div {least + 1}")).otherwise(
        F.expr(f"{more} + (slot - {edge}) div {max(least, 1)}")
    )
    start = F.col("shard") * least + F.least("shard", F.lit(more))
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("slot") - start)
    placed.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(placed.schema).parquet(path)


def shards_on_disk(docs: DataFrame, shards: int, **options) -> DataFrame:
    """Shuffled shards in a new folder of the shared checkpoint folder."""
    return shuffled_shards(docs, shared_path(docs.sparkSession, "shards"), shards, **options)
