"""Jobs without reference SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from dwcforge.operators import normalize_coordinates, standardize_life_stage, standardize_sex
from dwcforge.plans import jobs, reports


def _table(folder, name, columns):
    return pq.read_table(os.path.join(folder, name + ".parquet"), columns=columns).to_pylist()


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _score(a, b):
    if a == b:
        return 100
    if not a or not b:
        return 0
    return round(100 * (2 * _lcs(a, b) / (len(a) + len(b))))


# Python's own whitespace: Unicode White_Space plus U+001C..U+001F.
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _strip(v):
    return v.strip(_SPACES)


@pytest.mark.parametrize("raw, label", [
    ("Male", "Male"), (" femal\u00a0", "Female"), ("MALE", "Male"), ("hermaphrodit", "Hermaphrodite"),
    ("0", "Unknown"), ("worker bee", "Unknown"), (None, ""), ("  ", ""),
])
def test_sex_labels(spark, raw, label):
    row = standardize_sex(spark.createDataFrame([(raw,)], "sex string")).first()
    assert (row.sex, row.sex_p) == (_strip(raw or ""), label)


@pytest.mark.parametrize("raw, label", [
    (" Adult ", "adult"), ("juvenille", "juvenile"), ("fetuss", "fetus"), ("sub-adult", "subadult"),
    ("UNKNOWN", "Unknown"), ("larva", ""), (None, ""),
])
def test_life_stage_labels(spark, raw, label):
    assert standardize_life_stage(spark.createDataFrame([(raw,)], "lifeStage string")).first().lifeStage == label


def test_vocabulary_report_counts_the_labels_of_the_steps(spark, small):
    got = {(r.field, r.raw): (r.label, r.rows) for r in reports.vocabulary_match_report(spark, small).collect()}
    sex = {r.line_no: r.sex_p for r in jobs.standardize_sex_job(spark, small).collect()}
    stage = {r.line_no: r.lifeStage for r in jobs.standardize_life_stage_job(spark, small).collect()}
    want = {}
    for row in _table(small, "zoo_export", ["line_no", "sex", "lifeStage"]):
        for field, label in (("sex", sex[row["line_no"]]), ("lifeStage", stage[row["line_no"]])):
            known, n = want.get((field, row[field]), (label, 0))
            want[field, row[field]] = (known, n + 1)
    assert got == want


def test_fuzzy_merge_against_python(spark, small):
    got = {r.line_no: r.scientificNameAuthorship for r in jobs.fuzzy_merge_columns_job(spark, small).collect()}
    for row in _table(small, "fossil_export", ["line_no", "Author", "Authority"]):
        a, b = row["Author"] or "", row["Authority"] or ""
        want = a if a == b else b if _score(a, b) >= 80 else _strip(a + " " + b)
        assert got[row["line_no"]] == want, row


def test_dynamic_properties_against_python(spark, small):
    cols = ["expeditionName", "endYear", "endMonth", "endDay", "synonyms"]
    got = {r.line_no: r.dynamicProperties for r in jobs.dynamic_properties_job(spark, small).collect()}
    for row in _table(small, "zoo_export", ["line_no", *cols]):
        want = {c: row[c] for c in cols if row[c] not in (None, "")}
        parsed = json.loads(got[row["line_no"]])
        assert parsed == want and list(parsed) == list(want), row


def test_normalize_coordinates_by_example(spark):
    examples = {
        "59°'''N": "59°N", "59°15''N": "59°15'N", "59°'15''N": "59°N", "59°20'''N": "59°20'N", "18°3'5'E": "18°3'5''E", "59°20'N": "59°20'N",
        "near  7°8'9''W,\tcliff": "near 7°8'9''W cliff", "": "", None: "",
    }
    df = spark.createDataFrame([(t,) for t in examples], "coordinates string")
    found = [r.verbatimCoordinates for r in normalize_coordinates(df, "coordinates").collect()]
    assert found == list(examples.values())


def test_approximate_audits_within_five_percent(spark, small):
    exact = {r.collection: r for r in jobs.key_audit_job(spark, small).collect()}
    for r in jobs.approx_key_audit_job(spark, small).collect():
        e = exact[r.collection]
        assert r.total_rows == e.total_rows
        assert abs(r.distinct_keys_est - e.distinct_keys) <= 0.05 * e.distinct_keys
        assert r.duplicates_est == r.total_rows - r.distinct_keys_est
    data = _table(small, "zoo_export", None)
    for r in jobs.approx_value_profile_job(spark, small).collect():
        values = [row[r.column] for row in data]
        distinct = len({str(v) for v in values if v is not None})
        assert r.rows == len(values) and r.null_rows == sum(v is None for v in values)
        assert abs(r.distinct_est - distinct) <= max(1, 0.05 * distinct)
