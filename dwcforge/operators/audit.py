"""Key audits, value profiles and per-step row counts.

Audits are single aggregations. Row counts per step use ``DataFrame.observe``,
so they are collected by the job that writes the output, with no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from .frame import Columns, require


def key_audit(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct non-null keys, rows left by keep-first, duplicates and null-key flag.

    ``duplicates`` is total rows minus distinct keys, so null keys count as duplicates.
    """
    cols = Columns(df)
    require(cols, [key, *by], KeyError, "key_audit")
    k = cols[key]
    g = cols.frame.groupBy(*[cols[b].alias(b) for b in by]).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(k).alias("distinct_keys"),
        F.max(k.isNull()).alias("has_null_key"),
    )
    return g.select(
        *by,
        "total_rows",
        "distinct_keys",
        (F.col("distinct_keys") + F.col("has_null_key").cast("long")).alias("rows_after_dedup"),
        (F.col("total_rows") - F.col("distinct_keys")).alias("duplicates"),
        "has_null_key",
    )


def approx_key_audit(df: DataFrame, key: str, by: Sequence[str] = (), rsd: float = 0.02) -> DataFrame:
    """Exact row count with a HyperLogLog++ estimate of distinct non-null keys.

    ``rsd=0.02`` puts the estimate within 4% of the exact count about 95% of the time.
    """
    cols = Columns(df)
    require(cols, [key, *by], KeyError, "approx_key_audit")
    g = cols.frame.groupBy(*[cols[b].alias(b) for b in by]).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct(cols[key], rsd).alias("distinct_keys_est"),
    )
    return g.select(
        *by, "total_rows", "distinct_keys_est", (F.col("total_rows") - F.col("distinct_keys_est")).alias("duplicates_est")
    )


def approx_value_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row per column: estimated distinct non-null values, exact nulls and rows.

    Rows are unpivoted to (column, value-as-text) inside each task and grouped
    by column, so one HyperLogLog++ sketch per column is combined map-side;
    ``rsd=0.02`` keeps the estimate within 4% of the exact count about 95% of the time.
    """
    cols = Columns(df)
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column"), cols[n].cast("string").alias("value")) for n in cols.names]
    )
    long = cols.frame.select(F.inline(pairs))
    out = long.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_est"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_rows"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    return out


class StepCounter:
    """Attach named row counters to points of a plan; read them after one action.

    Each ``count`` call wraps the DataFrame in ``observe``; the counts arrive
    with the job that consumes the final DataFrame.
    """

    def __init__(self) -> None:
        self._obs: list[tuple[str, Observation]] = []

    def count(self, df: DataFrame, step: str, condition: Column | None = None) -> DataFrame:
        obs = Observation(f"rows_{len(self._obs)}_{step}")
        measure = F.count(F.lit(1)) if condition is None else F.count_if(condition)
        self._obs.append((step, obs))
        return df.observe(obs, measure.alias("rows"))

    def results(self) -> list[tuple[str, int]]:
        return [(step, int(obs.get["rows"])) for step, obs in self._obs]
