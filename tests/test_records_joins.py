"""Order-dependent operators and joins: brute-force references and repartition checks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dwcforge import operators as O

from .conftest import rows


def _fill(values):
    out, last = [], None
    for v in values:
        if v is not None:
            last = v
        out.append(last)
    return out


def test_forward_fill_matches_a_sequential_fill_across_buckets(spark):
    rng = random.Random(7)
    values = [None, None] + [rng.choice([None, None, "", f"k{i}"]) for i in range(2, 3000)]
    df = spark.createDataFrame(list(enumerate(values)), "line_no long, v string").repartition(7)
    got = dict(O.forward_fill(df, "v", "line_no", bucket_rows=37).select("line_no", "v").collect())
    assert [got[i] for i in range(len(values))] == _fill(values)


def test_a_long_table_is_filled_by_many_tasks(spark):
    line = F.col("id")
    df = spark.range(1_000_000).select(line.alias("line_no"), F.when(line % 1000 == 0, line).alias("v"))
    # Spark would bring partitions as small as these together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = O.forward_fill(df, "v", "line_no").groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.count_if(F.col("v") == F.col("line_no") - F.col("line_no") % 1000).alias("right")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t.right for t in tasks) == 1_000_000
    assert max(t.rows for t in tasks) < 500_000


def test_keep_first_and_first_non_null_survive_repartitioning(spark):
    rng = random.Random(11)
    data = [(rng.choice(["a", "b", None]), rng.choice([None, "x", "y", ""]), i) for i in range(400)]
    df = spark.createDataFrame(data, "k string, v string, o long")
    expected_first = {}
    expected_nn = {}
    for k, v, o in data:
        expected_first.setdefault(k, (k, v, o))
        if k is not None and v is not None:
            expected_nn.setdefault(k, v)
    for parts in (1, 5):
        shuffled = df.repartition(parts, "o")
        firsts = {r.k: tuple(r) for r in O.drop_duplicate_rows(shuffled, "k", "o").collect()}
        assert firsts == expected_first
        nn = {r.k: r.v for r in O.group_first_non_null(shuffled, "k", "o").collect()}
        assert nn == {k: expected_nn.get(k) for k in ("a", "b")}


def test_ordered_string_agg_keeps_empty_pieces_and_skips_nulls(spark):
    data = [("k", "a", 3), ("k", "", 1), ("k", None, 2), ("j", "b", 5), (None, "z", 0), ("k", "c", 100), ("e", None, 1)]
    df = spark.createDataFrame(data, "k string, v string, o long").repartition(3)
    got = dict(O.ordered_string_agg(df, "k", "v", "o", " | ", bucket_rows=2).collect())
    assert got == {"k": " | a | c", "j": "b", "e": ""}


def test_lookup_join_matches_null_keys_and_fans_out(spark):
    left = spark.createDataFrame([(1, "L1", None), (2, "L2", 10)], "id long, name string, key long")
    right = spark.createDataFrame([(None, "R1"), (None, "R2"), (10, "R3"), (10, "R4")], "key long, name string")
    out = O.lookup_join(left, right, "key")
    assert out.columns == ["id", "name_x", "key", "name_y"]
    assert rows(out) == [(1, "L1", None, "R1"), (1, "L1", None, "R2"), (2, "L2", 10, "R3"), (2, "L2", 10, "R4")]
    plain = O.lookup_join(left, right, "key", null_safe=False)
    assert rows(plain) == [(1, "L1", None, None), (2, "L2", 10, "R3"), (2, "L2", 10, "R4")]


def test_chained_joins_use_earlier_columns_and_skip_unknown_sources(spark):
    base = spark.createDataFrame([(1, 100), (2, None)], "id long, cat long")
    cat = spark.createDataFrame([(100, 7), (None, None)], "cat long, name_id long")
    names = spark.createDataFrame([(7, "Abies"), (None, "?")], "nid long, name string")
    merges = [
        {"source": "cat", "left_on": "cat", "right_on": "cat"},
        {"source": "missing", "left_on": "id", "right_on": "id"},
        {"source": "names", "left_on": "name_id", "right_on": "nid"},
    ]
    out = O.chained_lookup_join(base, merges, {"cat": cat, "names": names})
    assert rows(out.select("id", "name")) == [(1, "Abies"), (2, "?")]


def test_semi_join_never_multiplies(spark):
    media = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "occurrenceID string, n long")
    core = spark.createDataFrame([("a",), ("a",), ("b",)], "occurrenceID string")
    assert rows(O.extension_semi_join(media, core)) == [("a", 1), ("a", 1), ("b", 2)]


def test_key_audit_counts_null_keys_as_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    r = O.key_audit(df, "k").collect()[0]
    assert (r.total_rows, r.distinct_keys, r.rows_after_dedup, r.duplicates, r.has_null_key) == (4, 2, 3, 2, True)


def test_approximate_audit_is_close(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20000).cast("string").alias("k"))
    r = O.approx_key_audit(df, "k").collect()[0]
    assert r.total_rows == 50000 and abs(r.distinct_keys_est - 20000) <= 20000 * 0.05
    prof = {x.column: x for x in O.approx_value_profile(df).collect()}
    assert prof["k"].rows == 50000 and prof["k"].null_rows == 0


def test_forward_fill_with_a_hot_group_of_copies(spark):
    rng = random.Random(5)
    base = [None, None] + [rng.choice([None, None, f"k{i}"]) for i in range(2, 500)]
    data = [(i, v) for i, v in enumerate(base)]
    data += [(250, base[250])] * 2000  # one line delivered many times
    df = spark.createDataFrame(data, "line_no long, v string").repartition(5)
    expected = _fill(base)
    for collapse in (False, True):
        out = O.forward_fill(df, "v", "line_no", bucket_rows=64, collapse_copies=collapse)
        got = [tuple(r) for r in out.select("line_no", "v").collect()]
        assert len(got) == len(data)
        assert all(v == expected[i] for i, v in got)
