"""Recipe and dataset runners, join modes and load errors, on small tables built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dwcforge import operators as O
from dwcforge.plans.dataset import build_dataset, publish_dataset
from dwcforge.plans.recipe import apply_recipe
from dwcforge.sinks import insert_if_absent

from .conftest import rows


def _specimens(spark):
    return spark.createDataFrame(
        [("  1 ", "Fungi", 1987, 1), ("", "x", None, 2), ("2", None, 2001, 3)],
        "catalogNumber string, kingdom string, year long, line_no long",
    )


def test_recipe_renames_then_constants_then_steps(spark):
    recipe = {
        "mapping": {"kingdom": "taxonKingdom", "absent": "ignored"},
        "defaults": {"institutionCode": "XNM", "collectionCode": "fungi", "taxonKingdom": "Plantae"},
        "transformations": [
            {"function": "clean_whitespace", "params": {}},
            {"function": "generate_occ_id_triplet", "params": {}},
            {"function": "no_such_step", "params": {}},
            {"function": "drop_empty_rows", "params": {"column_to_check": "catalogNumber"}},
        ],
    }
    out = apply_recipe(_specimens(spark), recipe)
    assert out.columns[0] == "occurrenceID"
    assert rows(out.select("occurrenceID", "taxonKingdom", "year")) == [
        ("XNM:fungi:1", "Plantae", 1987), ("XNM:fungi:2", "Plantae", 2001)
    ]
    with pytest.raises(KeyError):
        apply_recipe(_specimens(spark), recipe, strict=True)


def test_recipe_order_dependent_steps_need_an_order(spark):
    recipe = {"load": {"database_table_pk_column": "catalogNumber"},
              "transformations": [{"function": "drop_duplicate_rows", "params": {}}]}
    with pytest.raises(ValueError):
        apply_recipe(_specimens(spark), recipe)
    out = apply_recipe(_specimens(spark), {**recipe, "order_by": "line_no"})
    assert out.count() == 3


def test_custom_step_is_called_with_its_params(spark):
    def tag(df, column, value):
        return df.withColumn(column, F.lit(value))

    recipe = {"transformations": [{"function": "tag", "params": {"column": "flag", "value": "y"}}]}
    out = apply_recipe(_specimens(spark), recipe, custom_steps={"tag": tag})
    assert {r.flag for r in out.collect()} == {"y"}


def test_dataset_without_media_source_and_with_a_failing_lookup(spark):
    config = {
        "occurrence": {
            "defaults": {"institutionCode": "XNM", "collectionCode": "c"},
            "transformations": [{"function": "generate_occ_id_triplet", "params": {}}],
        },
        "multimedia": {"mapping": {"file": "identifier"}},
        "broken": {"transformations": [{"function": "trim_value", "params": {"column": "nope", "value": "x"}}]},
        "merges": [{"source": "broken", "left_on": "catalogNumber", "right_on": "catalogNumber"}],
    }
    inputs = {"occurrence": _specimens(spark), "broken": _specimens(spark)}
    result = build_dataset(spark, config, inputs, strict=False)
    assert result.core.count() == 3
    assert result.media.columns == ["identifier", "occurrenceID"] and result.media.count() == 0
    with pytest.raises(ValueError):
        build_dataset(spark, config, inputs)


def test_sink_settings_are_checked_before_writing(spark, scratch):
    config = {"occurrence": {"load": {"write_to_db": True, "write_to_file": True,
                                      "targetFilePath": os.path.join(scratch, "out")}}}
    with pytest.raises(ValueError):
        publish_dataset(spark, config, {"occurrence": _specimens(spark)})
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_outer_and_right_joins_merge_same_named_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k long, l string")
    right = spark.createDataFrame([(2, "x"), (3, "y")], "k long, r string")
    assert rows(O.lookup_join(left, right, "k", how="outer")) == [(1, "a", None), (2, "b", "x"), (3, None, "y")]
    assert rows(O.lookup_join(left, right, "k", how="right")) == [(2, "b", "x"), (3, None, "y")]
    assert rows(O.lookup_join(left, right, "k", how="inner")) == [(2, "b", "x")]


def test_load_errors_propagate(spark, scratch):
    incoming = spark.createDataFrame([("a", 1)], "occurrenceID string, line_no long")
    with pytest.raises(Exception):
        insert_if_absent(spark, incoming, os.path.join(scratch, "no_such_table"), "occurrenceID", "line_no")


def test_step_counts_are_observed_by_the_writing_job(spark, scratch):
    counter = O.StepCounter()
    recipe = {
        "transformations": [
            {"function": "clean_whitespace", "params": {}},
            {"function": "drop_empty_rows", "params": {"column_to_check": "catalogNumber"}},
        ]
    }
    out = apply_recipe(_specimens(spark), recipe, counter=counter, label="occurrence")
    out.write.mode("overwrite").parquet(os.path.join(scratch, "counted"))
    assert counter.results() == [
        ("occurrence:read", 3), ("occurrence:1:clean_whitespace", 3), ("occurrence:2:drop_empty_rows", 2)
    ]
