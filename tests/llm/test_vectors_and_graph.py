"""Vector links, sharded comparison and components against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from dwcforge.llm import vectors
from dwcforge.llm.graph import components
from dwcforge.llm.shards import compare_in_shards


def cosine(x, y):
    x, y = np.array(x) / max(map(abs, x)), np.array(y) / max(map(abs, y))
    return x @ y / np.sqrt((x @ x) * (y @ y))


def linked(rows, least=vectors.MIN_COSINE):
    """Links and smallest reachable id of each row, by comparing all pairs."""
    count, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    sound = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    pairs = []
    for i, (a, x, k, *_) in enumerate(sound):
        for b, y, m, *_ in sound[:i]:
            if k == m and len(x) == len(y) and cosine(x, y) >= least:
                pairs.append((a, b))
                count[a] += 1
                count[b] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (count[i], group[i]) for i in count}


@pytest.mark.parametrize("limit", [vectors.SHARD_ROWS, 20])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(vectors, "SHARD_ROWS", limit)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 12))
    rows = [
        (i, (base[i % 12] + rng.standard_normal(12) * 0.15 * (i % 4)).tolist(), i % 3 if i % 17 else None, "x")
        for i in range(240)
    ]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0, None], [2.0], [5.0], [], [-1.0], rows[5][1], [1e200, 1e200], [1.0, 1.0]]
    rows += [(300 + i, v, rows[5][2], None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")
    found = vectors.near_duplicate_vectors(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked(rows)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vectors.near_duplicate_vectors(df.filter("false")).count() == 0


def test_a_vector_is_sent_once_to_be_compared(spark, monkeypatch):
    sent = []

    def counted(rows, *args, **options):
        sent.append(rows.count())
        return compare_in_shards(rows, *args, **options)

    monkeypatch.setattr(vectors, "compare_in_shards", counted)
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(64).tolist(), i % 2) for i in range(60)]
    rows += [(100 + i, [-0.0, 1.0 + i % 2 / 100, *[0.0] * 62], 0) for i in range(4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vectors.near_duplicate_vectors(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked(rows)
    assert sent == [62]


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 560)]
    links = [*chain, *star, (7, 9), (9, 8), (8, 7), (3, 3), (7, 9)]
    df = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components(df).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 560)}, 7: 7, 8: 7, 9: 7}
    assert components(df.filter("false")).count() == 0
