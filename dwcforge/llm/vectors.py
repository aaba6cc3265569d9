"""Near-duplicate vectors: a cosine join within labels by subspace pigeonholes.

For unit vectors a cosine of at least c means a squared distance of at most
2 - 2c. Vectors are rotated and split into blocks of dimensions; a pair within
that distance has a block within its share of it. Every two vectors of a label
meet in one task, which looks for such blocks by matrix products and verifies
what it finds by the exact cosine. A vector travels once for each part of its
label, not for each block, so that little more than the input is shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import quoted, written
from .graph import components, local_roots
from .shards import compare_in_shards

MIN_COSINE = 0.93
BLOCK_DIMENSIONS = 32
SHARD_ROWS = 1 << 16

_SLACK = 1e-5
_ROWS, _COLUMNS = 512, 1024


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def rotated(vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated, in single precision; blocks of columns share the variance."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares then stay finite
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return (unit @ turn).astype(np.float32)


def blocks_of(size: int) -> list[slice]:
    cuts = [*range(0, size, BLOCK_DIMENSIONS), size]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def cosines(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Cosines of the rows x[a[i]] and y[b[i]] in double precision, to the last bit near ``least``."""
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
    xx, yy = (x**2).sum(axis=1), (y**2).sum(axis=1)
    found = (x @ y.T)[a, b] / np.sqrt(xx[a] * yy[b])
    near = np.flatnonzero(np.abs(found - least) < 1e-12)
    for some in np.array_split(near, len(near) // _ROWS + 1):
        i, j = a[some], b[some]
        found[some] = (x[i] * y[j]).sum(axis=1) / np.sqrt(xx[i] * yy[j])
    return found


def linked_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray | None, min_cosine: float):
    """Yield arrays a, b of rows whose cosine is at least ``min_cosine``, some at a time.

    Pairs are of a row in ``left`` and one in ``right``, or without ``right`` of two in ``left``.
    """
    size = vectors.shape[1]
    parts, turn = blocks_of(size), rotation(size)
    share = (2 - 2 * min_cosine) / len(parts) + _SLACK

    def halves(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per block two forms of the rows, whose product is minus half the squared distance."""
        near = np.concatenate([
            rotated(vectors[rows[i : i + _ROWS]].astype(np.float64), turn) for i in range(0, len(rows), _ROWS)
        ])
        forms = []
        for part in parts:
            own = near[:, part]
            half, one = -(own**2).sum(axis=1, keepdims=True) / 2, np.ones((len(own), 1), np.float32)
            forms.append((np.hstack([own, half, one]), np.hstack([own, one, half])))
        return forms

    ours = halves(left)
    theirs = ours if right is None else halves(right)
    others = left if right is None else right
    for i in range(0, len(left), _ROWS):
        for j in range(0, len(others) if right is not None else min(i + _ROWS, len(left)), _COLUMNS):
            close = None
            for (x, _), (_, y) in zip(ours, theirs):
                within = x[i : i + _ROWS] @ y[j : j + _COLUMNS].T >= -share / 2
                close = within if close is None else np.logical_or(close, within, out=close)
            a, b = np.divmod(np.flatnonzero(close), close.shape[1])
            if right is None:
                once = j + b < i + a
                a, b = a[once], b[once]
            if not len(a):
                continue
            rows, a = np.unique(a, return_inverse=True)
            columns, b = np.unique(b, return_inverse=True)
            rows, columns = left[i + rows], others[j + columns]
            exact = cosines(vectors[rows].astype(np.float64), vectors[columns].astype(np.float64), a, b, min_cosine)
            linked = exact >= min_cosine
            yield rows[a[linked]], columns[b[linked]]


def near_duplicate_vectors(
    rows: DataFrame,
    vector: str = "embedding",
    label: str = "label",
    row_id: str = "vec_id",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """For each row its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels are equal and not null and the cosine of
    their vectors, in double precision, is at least ``min_cosine``. ``n_links``
    counts the other rows linked directly; the component is the smallest id
    reachable; the row with that id is kept. Rows without a label, and vectors
    that are null, empty, zero, of another length, or hold null or non-finite
    components link with nothing. Rows that share an id count as rows of their own.

    Equal vectors are compared once, with their number of rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    name = F.col(quoted(row_id))
    single = rows.select(quoted(vector)).dtypes[0][1] == "array<float>"  # widened where it is compared
    values = F.col(quoted(vector)).cast("array<float>" if single else "array<double>")
    sound = (
        F.col(quoted(label)).isNotNull()
        & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False))
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    )
    given = rows.select(name.alias("id"), F.col(quoted(label)).alias("label"), values.alias("vector"), sound.alias("sound"))
    usable = given.filter("sound")
    # Rows find their vector's result by a digest, so that vectors are not shuffled for it.
    digest = F.expr("unhex(sha2(cast(transform(vector, x -> if(x = 0, abs(x), x)) as string), 256))")
    distinct = written(
        usable.groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least"))
        .withColumns({"node": F.monotonically_increasing_id(), "digest": digest}),
        "vectors",
    )

    def compare(table: pa.Table) -> pa.RecordBatch:
        shard, part = table.column("shard").to_numpy(), table.column("part").to_numpy()
        crossing = table.column("crossing").to_numpy()
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        cuts = [*np.flatnonzero(np.diff(shard, prepend=shard[0] - 1)), len(shard)]
        for low, high in zip(cuts, cuts[1:]):
            if high - low < 2:
                continue
            flat = table.column("vector").slice(low, high - low).combine_chunks().flatten().to_numpy()
            own, other = np.arange(high - low), None
            if crossing[low]:
                first = part[low:high] == part[low]
                own, other = np.flatnonzero(first), np.flatnonzero(~first)
                if not len(other):
                    continue
            count, joined = np.zeros(high - low, np.int64), np.arange(high - low)
            for a, b in linked_pairs(flat.reshape(high - low, -1), own, other, min_cosine):
                np.add.at(count, a, copies[low + b])
                np.add.at(count, b, copies[low + a])
                if (joined[a] != joined[b]).any():
                    joined = local_roots(len(joined), joined[a], joined[b])[joined]
            links[low:high], root[low:high] = count, low + joined
        told = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(node[told]), pa.array(node[root[told]]), pa.array(links[told])], ["a", "b", "links"]
        )

    # A shard of vectors is compared by matrix products, so it can be a large one.
    dealt = distinct.select("node", "label", "copies", "vector", F.size("vector").alias("size"))
    links = compare_in_shards(dealt, ["label", "size"], "node", compare, "a long, b long, links long", limit=SHARD_ROWS)
    met = written(links, "vector-links")
    direct = met.groupBy("a").agg(F.sum("links").alias("links"))
    reached = (
        distinct.drop("vector").join(direct, F.col("node") == F.col("a"), "left").drop("a")
        .join(components(met).withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    found = reached.join(least, "component").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = given.filter("not sound").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = usable.select("id", "label", digest.alias("digest")).join(found, ["label", "digest"]).select("id", "n_links", "component_id")
    return linked.union(alone).select(
        F.col("id").alias(row_id), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
