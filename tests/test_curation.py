"""Curators' tables over small made-up rows and over whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dwcforge.plans import curation

from .conftest import rows


def test_issues_are_listed_in_order(spark):
    cases = [
        ("a", "1", "1987", ""), ("b", "", "1987-13", "no_number,bad_date"), ("c", "3", "", "repeated_id,no_date"),
        ("c", " ", "1987-02-28", "no_number,repeated_id"), ("d", "4", "1987-02-30", "bad_date"), ("e", "5", "NA", "bad_date"),
        ("f", "6", "2020-02-29", ""), ("g", None, None, "no_number,no_date"), ("h", "7", "1987-12", ""),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "occurrenceID string, catalogNumber string, eventDate string")
    assert rows(curation.with_issues(df)) == rows(spark.createDataFrame(cases))


def test_collectors_bring_spellings_together(spark):
    lines = [
        ("z", 1, "Ada  Berg & Bo Ek", "1900.0"), ("z", 1, "Ada  Berg & Bo Ek", "1900.0"), ("z", 2, "BERG, A.", "19"),
        ("h", 1, "A. Berg & Ada Berg", "1950"), ("h", 2, "Ek", None), ("h", 3, "N/A", "1800"), ("h", 4, " , X & ", "1800"),
        ("h", 5, None, "1800"), ("h", 6, "Åsa von Ån", "1801"),
    ]
    df = spark.createDataFrame(lines, "source string, line_no long, names string, year string")
    assert rows(curation.collectors(df)) == [
        ("berg", "a", 3, 3, 1900, 1950), ("ek", "", 1, 1, None, None), ("ek", "b", 1, 1, 1900, 1900), ("ån", "å", 1, 1, 1801, 1801),
    ]


def test_quarantine_and_clean_rows_are_all_rows(spark, tiny):
    held = curation.quarantine_bad_occurrences(spark, tiny)
    clean = spark.read.parquet(held.inputFiles()[0].rsplit("/", 2)[0] + "/clean")
    published = spark.read.parquet(held.inputFiles()[0].rsplit("/", 2)[0] + "/published")
    assert held.count() and held.drop("issues").union(clean).exceptAll(published).count() == 0
    assert held.count() + clean.count() == published.count()


def test_checklist_counts_each_specimen_once(spark, tiny):
    found = curation.species_checklist(spark, tiny)
    assert found.count() == found.select("scientificName", "country").distinct().count() > 0
    assert found.filter("first_year > last_year or specimens < 1 or scientificName = ''").count() == 0


def test_decimal_degrees_of_written_coordinates(spark):
    latitudes = {
        "59°20'30''N": 59 + 20.5 / 60, "53°33'''S": -53.55, "70°'36''N": 70.01, "35°'N": 35.0, "0°30'S approx": -0.5,
        "91°'N": None, "90°1'N": None, "5°60'N": None, "5°1'E": None, "°1'N": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in latitudes], "text string")
    parts = [F.regexp_extract("text", curation._DMS, i) for i in range(1, 5)]
    found = [r[0] for r in df.select(curation.decimal_degrees(*parts, latitude=True)).collect()]
    assert found == [None if v is None else pytest.approx(v) for v in latitudes.values()]


def test_map_grid_counts_specimens_by_cell(spark, tiny):
    found = curation.specimen_map_grid(spark, tiny).collect()
    assert {r.collection for r in found} == {"vascular", "pollen", "animals", "plants"}
    assert all((r.cell_lat is None) == (r.cell_lon is None) for r in found)
    assert all(-90 <= r.cell_lat <= 90 and -180 <= r.cell_lon <= 180 for r in found if r.cell_lat is not None)
