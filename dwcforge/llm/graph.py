"""Connected components, within a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 linked by a[i]-b[i], the smallest node that each can reach."""
    root = np.arange(size)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, up := root[root]):
            root = up


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has two long columns ``a`` and ``b``. Alternates two steps until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node next to it. Only minima are grouped by node, so a
    node with very many links is not gathered in one task. Each step's links are
    written to the shared folder; nothing but two totals reaches the driver.
    """
    pairs = _ordered(links.select("a", "b"))
    total = None
    while True:
        pairs = written(pairs, "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == total or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        total = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = _ordered(larger)
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        pairs = _ordered(
            pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, larger node first."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
