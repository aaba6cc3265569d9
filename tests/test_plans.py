"""Physical-plan properties: native execution, pushdown, pruning, partial aggregation, plan size."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dwcforge import operators as O
from dwcforge.plans import collections as C
from dwcforge.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_collection_pipelines_run_without_python_workers(spark, tiny):
    for dataset in ("fish", "birds", "animals", "algae", "vascular"):
        tables = C.collection_tables(spark, tiny, dataset)
        for df in (tables.core, tables.media):
            plan = _physical(df)
            assert not any(node in plan for node in PYTHON_NODES), dataset
            assert not any(node in plan for node in CROSS_JOINS), dataset


def test_filters_and_projections_reach_the_scan(spark, tiny):
    core = C.collection_tables(spark, tiny, "fish").core.select("occurrenceID", "eventDate")
    plan = _physical(core)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(collection,fish\)", plan)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "synonyms" not in read_schema and "locality" not in read_schema


def test_keep_first_reduces_before_the_shuffle_and_prunes_columns(spark, tiny):
    plan = _physical(jobs.drop_duplicate_rows_job(spark, tiny))
    read_schema = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "Comments" not in read_schema and "Collector" in read_schema
    exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:], plan


def test_forward_fill_has_no_unpartitioned_window_over_rows(spark, tiny):
    df = spark.range(0, 1000).select(F.col("id").alias("o"), F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    plan = _optimized(O.forward_fill(df, "v", "o", bucket_rows=100))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    # Exactly one window is unpartitioned: the one over the per-bucket table.
    assert windows.count("") <= 1 and any(w for w in windows)


def test_chained_recipe_plan_stays_small(spark, tiny):
    core = C.collection_tables(spark, tiny, "fish").core.where(F.col("country") == "Sweden")
    assert len(_optimized(core)) < 200_000


def test_wide_pipelines_compile_without_fallback(spark, tiny):
    """With fallback off, a generated-code failure (e.g. a method over 64 KB) raises instead."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        for dataset in ("vascular", "pollen", "animals", "birds", "algae", "fish"):
            tables = C.collection_tables(spark, tiny, dataset)
            tables.core.write.format("noop").mode("overwrite").save()
            tables.media.write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.set("spark.sql.codegen.fallback", "true")


def test_every_collection_has_its_recipe_applied(spark, tiny):
    found = {r.dataset for r in jobs.apply_recipe_job(spark, tiny).select("dataset").distinct().collect()}
    assert found == set(C.FAMILIES)
