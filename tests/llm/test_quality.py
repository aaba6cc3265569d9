"""Quality classifier: statistics of known texts, the density formula, and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwcforge.llm import queries, quality
from dwcforge.sources import read_table


def test_statistics_of_known_texts():
    assert quality.statistics_of(None) == quality.statistics_of(b"") == quality.statistics_of(b" \n") == [0.0] * len(quality.NAMES)
    found = dict(zip(quality.NAMES, quality.statistics_of(b"AB ab, 12 ##\nAB ab, 12 ##")))
    assert found["words"] == pytest.approx(np.log(9))
    assert found["capitals"] == found["digits"] == found["symbols"] == pytest.approx(np.sqrt(4 / 18))
    assert found["most frequent word"] == pytest.approx(0.5)
    assert found["distinct pairs"] == pytest.approx(5 / 8)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = b"one two three four\n" * 500
    whole = quality.statistics_of(text)
    monkeypatch.setattr(quality, "PIECE_BYTES", 100)
    # Only pairs of words across two pieces are not seen; all of them stand elsewhere.
    assert quality.statistics_of(text) == whole


def test_scores_equal_the_density_formula(spark):
    make = np.random.default_rng(0)
    size = len(quality.NAMES)
    values = np.vstack([make.normal(0, 1, (60, size)), make.normal(1, 2, (30, size))])
    labels = [1] * 60 + [0] * 30
    stats = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], "doc_id int, statistics array<double>, score string")
    known = spark.createDataFrame([*enumerate(labels), (7, None), (8, 5), (None, 1)], "doc_id int, quality int")
    found = {r.doc_id: r.score for r in quality.score_quality(stats, quality.learn(stats, known)).collect()}

    groups = [values[60:], values[:60]]
    spreads = [np.cov(g.T, bias=True) for g in groups]
    pooled = sum(len(g) * np.diag(s) for g, s in zip(groups, spreads)) / 90 + 1e-4
    logs = []
    for group, spread in zip(groups, spreads):
        weight = max(quality.SHRINKAGE, size / (size + len(group)))
        shrunk = (1 - weight) * spread + weight * np.diag(pooled)
        apart = values - group.mean(0)
        logs.append(np.log((len(group) + 0.5) / 91) - np.linalg.slogdet(shrunk)[1] / 2 - (apart @ np.linalg.inv(shrunk) * apart).sum(1) / 2)
    expected = 1 / (1 + np.exp(logs[0] - logs[1]))
    assert [found[i] for i in range(90)] == pytest.approx(expected.tolist(), abs=1e-9)


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "Some words here."), (2, None), (3, "")], "doc_id int, text string")
    stats = quality.text_statistics(docs)
    for labels in ([], [(1, 1)], [(1, 0), (2, 0)]):
        model = quality.learn(stats, spark.createDataFrame(labels, "doc_id int, quality int"))
        scores = [r.score for r in quality.score_quality(stats, model).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(stats.filter("false"), model).collect() == []


def test_held_out_labels(spark, small):
    found = queries.document_quality(spark, small)
    assert found.count() == read_table(spark, small, "documents").count()
    held = found.filter("held_out").join(read_table(spark, small, "labels"), "doc_id").filter("quality is not null")
    right, count = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert count > 50 and right >= 0.95
