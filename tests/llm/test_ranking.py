"""Ranked search against a plain version of its formula, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from dwcforge.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ranking._CAPITALS, ranking._CAPITALS.lower())


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, top):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    held, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, words in asked.items():
        scored = []
        for doc, own in counts:
            score = 0
            for w in words & own.keys():
                m = 100 - 90 + (90 * own.total() * held) // total
                score += floor(1000 * log((2 * held + 2) / (2 * df[w] + 1))) * (1_000_000_000 * own[w] // (1000 * own[w] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        found += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:top])]
    return found


@pytest.mark.parametrize("documents", [7, 1 << 15])
def test_ranks_equal_the_plain_formula(spark, monkeypatch, documents):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", documents)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", 5)
    make = random.Random(1)
    # Frequent and rare words, so that every owner stage has some.
    words = [f"W{int(make.paretovariate(0.5)) % 3000}é" for _ in range(6000)]
    docs = [(i, " ".join(words[i * 9 : i * 9 + make.randrange(1, 40)])) for i in range(600)]
    docs += [(601, None), (602, ""), (603, "...;"), (604, docs[3][1]), (3, docs[3][1]), (None, "w1é"), (605, "w1é " * 50_000)]
    items = [(i, " ".join(make.sample(words, 12))) for i in range(20)]
    items += [(20, None), (21, "unheard-of"), (None, "W1É w1é w2é"), (22, docs[3][1]), (22, "W5é")]
    found = ranking.rank_documents(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, score int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int"), top=4,
    )
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(plain(docs, items, 4), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert ranking.rank_documents(docs.filter("false"), items).collect() == []
    assert ranking.rank_documents(docs, items.filter("false")).collect() == []
    assert [r.rank for r in ranking.rank_documents(docs, items).collect()] == [1]
