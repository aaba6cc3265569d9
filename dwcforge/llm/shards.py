"""Compare rows that share a key, without gathering a large key in one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 1000


def compare_in_shards(
    rows: DataFrame,
    keys: list[str],
    identity: str,
    compare: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    limit: int = SHARD_ROWS,
) -> DataFrame:
    """Bring every two rows with equal keys together in some task.

    A key with more than ``limit`` rows is dealt into parts by a hash of
    ``identity``, and each two parts meet in a task of their own, so a task holds
    about two parts and no pair is left out. ``compare`` gets the rows of some
    whole shards, sorted, with the column ``shard`` telling them apart. Rows of
    one part meet in several shards; those where ``crossing`` is true are there
    for pairs of different ``part`` only.
    """
    parts = (
        rows.groupBy(*keys).count().filter(F.col("count") > limit)
        .select(*keys, F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    )
    part = F.coalesce(F.expr(f"pmod(xxhash64({identity}, 7), parts)").cast("int"), F.lit(0))
    pair = F.expr(
        "explode(transform(sequence(0, coalesce(parts, 1) - 1), x -> array(least(x, part), greatest(x, part))))"
    )
    dealt = (
        rows.join(parts, keys, "left").withColumn("part", part)
        .select(*rows.columns, "part", pair.alias("pair"))
        .withColumn("shard", F.xxhash64(*keys, "pair"))
        .withColumn("crossing", F.expr("pair[0] <> pair[1]")).drop("pair")
    )

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            shard = held.column("shard").to_numpy()
            whole = int(shard.searchsorted(shard[-1])) if len(shard) else 0
            if whole:
                yield compare(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield compare(held)

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, schema)
