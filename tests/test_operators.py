"""Operators on small tables built in the test, including odd rows."""

from __future__ import annotations

import os

import pytest

from dwcforge import operators as O
from dwcforge.operators.frame import needs_exact_names
from dwcforge.plans.collections import collection_tables

from .conftest import rows


def test_collapse_synonyms_joins_remarks_in_line_order(spark):
    # Made-up specimens: a stray first line, two folded ones, one of them without remarks.
    lines = [
        (40, "NRM 7", "Orthis alba", "Dahl 1901", None), (10, None, "lost", "line", "x"), (30, None, None, None, "Gotland"),
        (20, "NRM 5", None, None, None), (60, None, "Orthis nova", None, "Skåne"), (50, None, "", ", Berg", "Öland"),
    ]
    df = spark.createDataFrame(lines, "line_no long, nr string, taxon string, who string, place string")
    out = O.collapse_synonyms(df, "nr", "taxon", "who")
    assert (out.columns[0], out.columns[-1]) == ("nr", "taxonRemarks")
    found = {r.nr: (r.line_no, r.place, r.taxonRemarks) for r in out.collect()}
    assert found == {
        "NRM 5": (20, "Gotland", " | "), "NRM 7": (40, "Öland", "Orthis alba, Dahl 1901 | Berg | Orthis nova"),
    }


@pytest.mark.parametrize("bucket_rows", [1, 2, 7, 1000])
def test_specimens_with_many_lines_fold_alike_in_buckets_of_any_size(spark, bucket_rows):
    # Made-up specimens: one of 40 lines, whose place is first named in line 13.
    lines = [(i, "A" if i == 1 else None, f"s{i}", None, "Öland" if i in (13, 14) else None) for i in range(1, 41)]
    lines += [(41, "B", None, "Berg", "Skåne"), (42, "A", "again", None, "late")]
    df = spark.createDataFrame(lines, "line_no long, nr string, taxon string, who string, place string").repartition(5)
    found = {r.nr: r for r in O.collapse_synonyms(df, "nr", "taxon", "who", bucket_rows=bucket_rows).collect()}
    assert found["A"].taxonRemarks == " | ".join([*(f"s{i}" for i in range(1, 41)), "again"])
    assert (found["A"].line_no, found["A"].place, found["A"].taxon) == (1, "Öland", "s1")
    assert (found["B"].taxonRemarks, found["B"].place, len(found)) == ("Berg", "Skåne", 2)


def test_clean_whitespace_covers_unicode_spaces_and_chosen_columns(spark):
    df = spark.createDataFrame([(1, "\u00a0river\t \u2003bank\n", " k "), (2, "\n\t", None)], "n long, place string, code string")
    assert O.clean_whitespace(df).collect() == [(1, "river bank", "k"), (2, "", None)]
    assert O.clean_whitespace(df, ["place"]).first().code == " k "


@pytest.mark.parametrize(
    ("raw", "label"),
    [("Hona", "Female"), ("male?", "Male"), ("Castrate", "Castrated"), ("-", "Unknown"), ("qqq", "Unknown"), (" ", ""), (None, "")],
)
def test_standardize_sex_labels(spark, raw, label):
    assert O.standardize_sex(spark.createDataFrame([(raw,)], "sex string")).first().sex_p == label


def test_standardize_life_stage_needs_more_than_eighty(spark):
    stages = {"SUBADULT": "subadult", "juvenlie": "juvenile", "embryos": "embryo", "larva": "", "okänd": "", None: ""}
    df = spark.createDataFrame([(s,) for s in stages], "lifeStage string")
    assert [r.lifeStage for r in O.standardize_life_stage(df).collect()] == list(stages.values())


def test_both_vocabularies_in_one_pass_label_as_the_single_steps(spark):
    values = ["Hona", " male?", "juvenlie", "-", "SUBADULT ", "", None, "sx", "l", "okänd", "Female", "qqq"]
    df = spark.createDataFrame([(i, a, b) for i, a in enumerate(values) for b in values], "n int, sex string, lifeStage string")
    single = O.standardize_life_stage(O.standardize_sex(df))
    both = O.standardize_sex_and_life_stage(df)
    assert both.columns == single.columns
    assert rows(both) == rows(single)
    clashing = O.standardize_sex_and_life_stage(df.withColumnRenamed("n", "SEX_P"))
    assert rows(clashing) == rows(single)


def test_steps_for_some_rows_leave_the_others_as_they_are(spark):
    df = spark.createDataFrame(
        [("birds", "2000", ""), ("birds", "2000", "1"), ("mammals", "2000", ""), (None, "2000", None)],
        "collection string, year string, nr string",
    )
    only = {"collection": ["birds", "bats"]}
    assert rows(O.drop_empty_rows(df, "nr", only)) == rows(df.where("collection is null or collection <> 'birds' or nr = '1'"))
    assert [r.year for r in O.trim_value(df, "year", "00", only).collect()] == ["2", "2", "2000", "2000"]
    with pytest.raises(KeyError):
        O.drop_empty_rows(df, "nr", {"kind": ["birds"]})


def test_fuzzy_merge_takes_the_second_of_two_close_names(spark):
    pairs = [("Linnaeus", "Linnæus"), ("Retzius", "Thunberg"), (None, "Lovén"), ("Lovén", None)]
    df = spark.createDataFrame(pairs, "author string, authority string")
    merged = [r.name for r in O.fuzzy_merge_columns(df, "author", "authority", "name").collect()]
    assert merged == ["Linnæus", "Retzius Thunberg", "Lovén", "Lovén"]


def test_move_entities_leaves_other_values_and_targets_alone(spark):
    df = spark.createDataFrame([("Baltic Sea", None), ("Sweden", "Vänern"), (None, "x")], "country string, water string")
    moved = O.move_entities(df, "country", "water", ["Baltic Sea"]).collect()
    assert [tuple(r) for r in moved] == [("", "Baltic Sea"), ("Sweden", "Vänern"), (None, "x")]


def test_match_filters_split_the_rows_and_keep_nulls_on_one_side(spark):
    files = ["shell_tumme.jpg", "shell.jpg", "TUMME.jpg", None]
    df = spark.createDataFrame([(f,) for f in files], "file string")
    kept = [r.file for r in O.select_matched_string(df, "file", "_t.mme").collect()]
    left = [r.file for r in O.drop_matched_string(df, "file", "_t.mme").collect()]
    assert (kept, left) == (files[:1], files[1:])


def test_published_fossils_derive_fields_from_the_folded_lines(spark, scratch):
    # Made-up lines: the first names a country, its continuation an ocean and the date.
    table = {
        "CatalogueID": ["PA 1", None, "PA 2"], "Country": ["Finland", "Southern Ocean", None],
        "DateStamp": [None, "2001-02-03", None], "LocalityName": ["Cliff", None, None], "SiteName": [None, "North", None],
        "CollYear": [None, "1950", "1960"], "CollMonth": ["7", "8", None], "AssociatedMedia": ["a.jpg", "b.jpg/a.jpg", None],
    }
    names = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "fossil_export.parquet")).schema
    lines = [
        tuple({"line_no": i, "collection": "animals"}.get(n, table.get(n, [None] * 3)[i]) for n in names.names) for i in range(3)
    ]
    spark.createDataFrame(lines, names).write.parquet(os.path.join(scratch, "fossil_export.parquet"))
    built = collection_tables(spark, scratch, "animals")
    first = next(r for r in built.core.collect() if r.catalogNumber == "PA 1")
    assert (first.country, first.waterBody, first.locality) == ("Finland", "", "Cliff - North")
    assert (first.eventDate, first.modified, first.createdDate[:10]) == ("1950-07", "2001-02-03", "2001-02-03")
    assert sorted(r.identifier.rsplit("/", 1)[-1] for r in built.media.collect()) == ["a.jpg", "b.jpg"]


def test_missing_column_rules(spark):
    df = spark.createDataFrame([("a",)], "col string")
    with pytest.raises(ValueError):
        O.replace_values(df, ["nope"], "x")
    assert O.normalize_timestamp(df, "createdDate").collect() == df.collect()
    assert O.drop_empty_rows(df, "nope").collect() == df.collect()
    with pytest.raises(KeyError):
        O.occurrence_id(df)


def test_drop_empty_rows_keeps_whitespace(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "c string")
    assert [r.c for r in O.drop_empty_rows(df, "c").collect()] == [" ", "x"]


def test_constants_overwrite_and_exact_drops(spark):
    df = spark.createDataFrame([("Fungi", "a", "b")], "kingdom string, Identifier string, identifier string")
    assert needs_exact_names(df.columns)
    out = O.constant_columns(df, {"kingdom": "Plantae"})
    assert out.collect()[0]["kingdom"] == "Plantae"
    kept = O.drop_columns(df, ["Identifier"])
    assert kept.columns == ["kingdom", "identifier"] and kept.collect()[0][1] == "b"


def test_occurrence_id_prints_null_as_nan(spark):
    df = spark.createDataFrame([("I", "C", None)], "institutionCode string, collectionCode string, catalogNumber string")
    out = O.occurrence_id(df)
    assert out.columns[0] == "occurrenceID" and out.collect()[0][0] == "I:C:nan"


def test_replace_values_fills_nulls(spark):
    df = spark.createDataFrame([("Unknown",), ("Unknown Bay",), (None,), ("unknown",)], "c string")
    assert [r.c for r in O.replace_values(df, "c", "Unknown", "?").collect()] == ["?", "Unknown Bay", "?", "unknown"]


def test_normalize_nulls_exact_words(spark):
    df = spark.createDataFrame([("none", 1), ("NONE", 2), ("I:C:nan", 3), (None, None)], "c string, n long")
    assert [tuple(r) for r in O.normalize_nulls(df).collect()] == [("", 1), ("NONE", 2), ("I:C:nan", 3), ("", None)]


def test_fossil_fields(spark):
    df = spark.createDataFrame(
        [("Lake", None, "5", None, "d1"), ("Lake", "Site", "123", "7", "d2")],
        "LocalityName string, SiteName string, month string, day string, modified string",
    )
    got = [(r.locality, r.month, r.day, r.createdDate) for r in O.fossil_fields(df).collect()]
    assert got == [(None, "05", "", "d1"), ("Lake - Site", "123", "07", "d2")]


def test_partial_date(spark):
    df = spark.createDataFrame(
        [("1987.0", "3.0", "7.0"), ("1987", None, "7"), (None, "3", "7"), ("1987", "13", "40")],
        "y string, m string, d string",
    )
    got = [r.eventDate for r in O.partial_date(df, "y", "m", "d").collect()]
    assert got == ["1987-03-07", "1987", "", "1987-13-40"]


def test_dms_and_dynamic_properties(spark):
    df = spark.createDataFrame(
        [("59", "20", "15", "N", "å", ""), ("59", None, "15", "", "", None), (None, None, None, None, None, None)],
        "d string, m string, s string, h string, a string, b string",
    )
    out = O.dynamic_properties(O.dms_coordinates(df, "d", "m", "s", "h", "v"), ["a", "b", "c"])
    got = [(r.v, r.dynamicProperties) for r in out.collect()]
    assert got == [("59° 20' 15'' N", '{"a":"å"}'), ("59° 15''", "{}"), ("", "{}")]


def test_split_and_explode(spark):
    df = spark.createDataFrame([("a// b", 1), (None, 2), ("", 3)], "m string, line_no long")
    got = rows(O.split_and_explode(df, "m", "/", position="pos").select("line_no", "pos", "m"))
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, None), (3, 1, "")]


def test_empty_extension_keeps_mapped_columns(spark):
    empty = O.ensure_extension(spark, None, ["identifier", "creator"])
    assert empty.columns == ["identifier", "creator", "occurrenceID"] and empty.count() == 0


def test_operators_on_names_that_differ_only_in_case(spark):
    df = spark.createDataFrame(
        [(" a  b ", "T1", "x", "y", "1", 1), (None, "t2", "Africa", "", None, 2)],
        "Type string, type string, Identifier string, identifier string, catalogNumber string, line_no long",
    )
    cleaned = O.clean_whitespace(df)
    assert cleaned.columns == df.columns and cleaned.collect()[0][0] == "a b"
    ids = O.occurrence_id(
        O.constant_columns(cleaned, {"institutionCode": "I", "collectionCode": "C"}), target="occurrenceID"
    )
    assert ids.columns[0] == "occurrenceID" and "Type" in ids.columns and "type" in ids.columns
    moved = O.move_entities(ids, "Identifier", "identifier", ["Africa"])
    got = {r[moved.columns.index("line_no")]: (r[moved.columns.index("Identifier")], r[moved.columns.index("identifier")])
           for r in moved.collect()}
    assert got == {1: ("x", "y"), 2: ("", "Africa")}
    firsts = O.drop_duplicate_rows(moved, "catalogNumber", "line_no")
    assert sorted(r[firsts.columns.index("line_no")] for r in firsts.collect()) == [1, 2]
    renamed = O.rename_columns(moved, {"type": "kind"})
    assert "Type" in renamed.columns and "kind" in renamed.columns and "type" not in renamed.columns
