"""Specimen histories against a plain walk through the exported lines."""

from __future__ import annotations

import os
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from dwcforge.plans.history import record_versions, specimen_history


def _versions(lines):
    """(collection, number, version, from, to, changed) of all lines, given as dicts."""
    clean = [{k: " ".join(v.split()) if isinstance(v, str) else v for k, v in r.items()} for r in lines]
    clean = [r for r in clean if r["catalogNumber"]]
    specimen = lambda r: (r["collection"], r["catalogNumber"])
    found = []
    for key, rows in groupby(sorted(clean, key=lambda r: (*specimen(r), r["exported_at"], r["line_no"])), specimen):
        own, before = [], None
        for row in rows:
            values = {k: v or "" for k, v in row.items() if k not in ("line_no", "exported_at")}
            changed = [] if before is None else [k for k in values if values[k] != before[k]]
            if before is None or changed:
                own.append((row["exported_at"], ",".join(changed)))
            before = values
        ends = [start for start, _ in own[1:]] + [None]
        found += [(*key, i + 1, start, end, changed) for i, ((start, changed), end) in enumerate(zip(own, ends))]
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_plain_walk(spark, data_root, name):
    folder = os.path.join(data_root, name)
    lines = pq.read_table(os.path.join(folder, "zoo_export.parquet")).to_pylist()
    for row in lines:
        row["exported_at"] = row["exported_at"].replace(tzinfo=None)
    key = lambda r: r[:3]
    found = [tuple(r) for r in specimen_history(spark, folder).collect()]
    assert sorted(found, key=key) == sorted(_versions(lines), key=key)
    assert any(r[2] > 1 for r in found)


def test_late_lines_copies_and_returns_to_older_values(spark):
    rows = [
        ("a", 5, 50, "x", None), ("a", 1, 10, "x", ""), ("a", 3, 30, "y", "z"), ("a", 3, 30, "y", "z"), ("a", 2, 20, "x", None),
        (None, 1, 1, "n", "n"),
    ]
    df = spark.createDataFrame(rows, "id string, line long, at long, v string, w string")
    found = sorted(map(tuple, record_versions(df, ["id"], "at", "line").where("id is not null").collect()))
    assert found == [("a", 1, 10, 30, ""), ("a", 2, 30, 50, "v,w"), ("a", 3, 50, None, "v,w")]
