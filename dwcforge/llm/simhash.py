"""SimHash near-duplicates: fingerprints of word shingles, linked through BK-trees."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import add_columns, quoted, written
from .graph import components, local_roots
from .shards import compare_in_shards

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

_LANES = np.uint64(0x0101010101010101)
_QUERIES = 2048


def fingerprints(texts: list[bytes | None], words_each: int) -> list[list[int]]:
    """64-bit SimHash of each text, as signed numbers."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    ends = []
    for text in texts:
        words = (text or b"").lower().split()
        if len(words) > words_each:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
        else:
            shingles = iter([b" ".join(words)] if words else [])
        hashes.extend(map(xxh64_intdigest, shingles, repeat(SEED)))
        ends.append(len(hashes))
    values = np.array(hashes, dtype=np.uint64)
    counts = np.diff([0, *ends])
    filled = np.flatnonzero(counts)
    result = np.zeros(len(texts), dtype=np.uint64)
    if len(filled):
        starts = np.array(ends)[filled] - counts[filled]
        # Eight counters of a byte each share a word, so sums stop at 255 rows.
        steps = [np.arange(s, s + n, 255) for s, n in zip(starts, counts[filled])]
        first_step = np.cumsum([0] + [len(s) for s in steps[:-1]])
        at = np.concatenate(steps)
        for bit in range(8):
            sums = np.add.reduceat((values >> np.uint64(bit)) & _LANES, at)
            lanes = sums.view(np.uint8).reshape(-1, 8).astype(np.int64)
            ones = np.add.reduceat(lanes, first_step, axis=0)
            over = (2 * ones > counts[filled, None]).astype(np.uint64)
            result[filled] |= (over << np.arange(bit, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return [result.view(np.int64).tolist()]


def close_pairs(shard: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a shard whose values differ in at most ``radius`` bits.

    Each shard gets a BK-tree: a child hangs under its parent by its distance to
    it. All trees grow a level at a time, and all searches go down together,
    along those edges only whose distance is within the radius of their own.
    ``shard`` is sorted; the values of a shard differ from each other.
    """
    rows = np.arange(len(value))
    root = np.searchsorted(shard, shard)
    at, waiting = root.copy(), np.flatnonzero(rows != root)
    edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(waiting):
        edge = at[waiting] * 65 + np.bitwise_count(value[waiting] ^ value[at[waiting]])
        new, first, own = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(new)
        children.append(waiting[first])
        at[waiting] = waiting[first][own]
        waiting = waiting[at[waiting] != waiting]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]

    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(value), _QUERIES):
        query = rows[start : start + _QUERIES]
        node = root[query]
        while len(query):
            distance = np.bitwise_count(value[query] ^ value[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            found.append((query[near], node[near]))
            low = np.searchsorted(edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(edge, node * 65 + np.minimum(distance + radius, 64), "right")
            count = high - low
            ahead = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            query, node = np.repeat(query, count), child[ahead]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def block_masks(count: int, radius: int) -> list[int]:
    """Bit masks such that close fingerprints agree under one of them at least.

    ``radius`` differing bits leave all but ``radius`` of the blocks equal. The
    more fingerprints there are, the more blocks: shards then stay small.
    """
    blocks = radius + 1
    while blocks < 64 and count >> (64 * (blocks - radius) // blocks) > 64:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The SimHash ``fingerprint`` (long) and ``component_id`` of each document.

    One row per row of ``docs``, with its id. The component is the smallest id
    reachable over fingerprints that differ in at most ``max_bits`` bits. Texts
    that are null or have no words share the fingerprint zero. A null id never
    names a component that has another.

    Only distinct fingerprints are compared, in shards of those that agree in
    some blocks of bits; a shard hands on one link per fingerprint at most.
    """
    marked = written(
        add_columns(
            docs, F.col(quoted(text)).cast("binary"), "fingerprint long",
            lambda: lambda texts: fingerprints(texts, words), keep=[doc_id],
        ),
        "fingerprints",
    )
    distinct = written(marked.groupBy("fingerprint").agg(F.min(quoted(doc_id)).alias("least id")), "distinct")
    masks = block_masks(distinct.count(), max_bits)
    keyed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"),
    )

    def compare(rows: pa.Table) -> pa.RecordBatch:
        value = rows.column("fingerprint").to_numpy()
        a, b = close_pairs(rows.column("shard").to_numpy(), value.view(np.uint64), max_bits)
        root = local_roots(len(value), a, b)
        linked = np.flatnonzero(root != np.arange(len(value)))
        return pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

    links = compare_in_shards(keyed, ["mask", "bits"], "fingerprint", compare, "a long, b long")
    reached = distinct.join(components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = reached.groupBy("component").agg(F.min("least id").alias("component_id"))
    by_fingerprint = reached.join(names, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(quoted(doc_id), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Ids are taken to name one row each. Rows with a null id stay.
    """
    found = near_duplicates(docs, text, doc_id, **options)
    gone = found.filter(F.col(quoted(doc_id)) != F.col("component_id")).select(F.col(quoted(doc_id)).alias("gone id"))
    return docs.join(gone, F.col(quoted(doc_id)) == F.col("gone id"), "left_anti")
