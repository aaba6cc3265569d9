"""Files with quoted line breaks, cut into blocks at every possible place."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from dwcforge.sources import read_delimited


def _file(path, seed, rows, end="\n"):
    make = random.Random(seed)
    values = ["", "plain", "two\nlines", 'a ""quote""', ";", "\n\n", "é ü", "x" * 50, '"', "last\n"]
    text = io.StringIO()
    out = csv.writer(text, delimiter=";", lineterminator=end)
    out.writerow(["n", "a", "b"])
    data = [(str(i), make.choice(values), make.choice(values)) for i in range(rows)]
    out.writerows(data)
    with open(path, "wb") as fh:
        fh.write(text.getvalue().encode())
    return data


@pytest.fixture
def split(spark):
    setting = {"spark.sql.files.maxPartitionBytes": None, "spark.sql.files.openCostInBytes": "1"}

    def at(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", f"{size}b")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")

    yield at
    for name in setting:
        spark.conf.unset(name)


@pytest.mark.parametrize("size", [97, 1000, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_same_rows_however_the_file_is_split(spark, scratch, split, size, end):
    path = os.path.join(scratch, "a.csv")
    data = _file(path, 1, 150, end)
    split(size)
    df = read_delimited(spark, path, sep=";", record_col="record", null_tokens=[])
    if size < 1000:
        assert df.rdd.getNumPartitions() > 10
    got = [(r.n, r.a or "", r.b or "", r.record) for r in df.orderBy("record").collect()]
    assert got == [(*row, i + 1) for i, row in enumerate(data)]


def test_lines_to_skip_and_quoted_line_breaks_in_one_file(spark, scratch, split):
    path = os.path.join(scratch, "b.csv")
    with open(path, "w") as fh:
        fh.write('Export of 5" nails\n\nn;a\n1;"two\nlines"\n# a remark with a " in it\n2;"three\n\nlines"\n3;x\n')
    for size in (10, 25, 1 << 20):
        split(size)
        df = read_delimited(spark, path, sep=";", skip_rows=[0, 1, 5], record_col="record")
        assert sorted(map(tuple, df.collect())) == [("1", "two\nlines", 1), ("2", "three\n\nlines", 2), ("3", "x", 3)]


def test_every_line_is_a_record_without_multi_line(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    with open(path, "w") as fh:
        fh.write("n;a\n1;x\n2;y\n")
    for options in ({}, {"record_col": "record"}, {"skip_rows": [1]}):
        rows = read_delimited(spark, path, sep=";", multi_line=False, **options).collect()
        assert [r.n for r in rows] == (["2"] if "skip_rows" in options else ["1", "2"])
