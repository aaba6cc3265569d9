"""Lookup joins, chained lookups and the media semi-join.

Joins are plain equi-joins; Spark picks the strategy and AQE re-plans at run
time, broadcasting a lookup only once its measured size is under the broadcast
threshold and splitting skewed partitions. Nothing here forces a broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frame import Columns

log = logging.getLogger(__name__)


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str] | None = None,
    how: str = "left",
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join ``left`` to a lookup.

    With ``null_safe`` (the default) null keys match each other. Duplicate
    lookup keys multiply rows. A key with the same name on both sides appears
    once; differently named keys both stay. Other names present on both sides
    get ``suffixes``. ``how`` is any Spark join type (left, inner, right, outer).
    """
    lk = _as_list(left_on)
    rk = _as_list(right_on) if right_on is not None else list(lk)
    if len(lk) != len(rk):
        raise ValueError("lookup_join: left_on and right_on differ in length")
    L, R = Columns(left), Columns(right)
    missing = [k for k in lk if k not in L] + [k for k in rk if k not in R]
    if missing:
        raise KeyError(f"lookup_join: missing key column(s) {missing}")
    lt = L.frame.toDF(*[f"__l{i}" for i in range(len(L.names))])
    rt = R.frame.toDF(*[f"__r{i}" for i in range(len(R.names))])

    def lcol(n):
        return F.col(f"__l{L.names.index(n)}")

    def rcol(n):
        return F.col(f"__r{R.names.index(n)}")

    cond = None
    for a, b in zip(lk, rk):
        c = lcol(a).eqNullSafe(rcol(b)) if null_safe else lcol(a) == rcol(b)
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, how)

    merged_keys = {a for a, b in zip(lk, rk) if a == b}
    shared = (set(L.names) & set(R.names)) - merged_keys
    out = []
    for i, n in enumerate(L.names):
        c = F.col(f"__l{i}")
        if n in merged_keys:
            if how in ("right", "right_outer", "rightouter"):
                c = rcol(n)
            elif how in ("outer", "full", "full_outer", "fullouter"):
                c = F.coalesce(c, rcol(n))
        out.append(c.alias(n + suffixes[0] if n in shared else n))
    if how not in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        for j, n in enumerate(R.names):
            if n in merged_keys:
                continue
            out.append(F.col(f"__r{j}").alias(n + suffixes[1] if n in shared else n))
    return joined.select(*out)


def chained_lookup_join(
    base: DataFrame,
    merges: Sequence[Mapping],
    sources: Mapping[str, DataFrame],
    null_safe: bool = True,
) -> DataFrame:
    """Apply lookup joins in list order; a later join may use columns an earlier one brought.

    Each merge names a ``source`` in ``sources`` plus ``left_on``, ``right_on``
    and ``how`` (default left). An unknown source is skipped with a warning.
    """
    out = base
    for spec in merges:
        src = sources.get(spec["source"])
        if src is None:
            log.warning("chained_lookup_join: source %r unknown, join skipped", spec["source"])
            continue
        out = lookup_join(
            out, src, spec["left_on"], spec.get("right_on"), spec.get("how", "left"), null_safe=null_safe
        )
    return out


def extension_semi_join(media: DataFrame, core: DataFrame, key: str = "occurrenceID") -> DataFrame:
    """Media rows whose key is in the core table, each kept once; never multiplies rows."""
    M, C = Columns(media), Columns(core)
    if key not in M or key not in C:
        raise KeyError(f"extension_semi_join: {key!r} missing")
    keys = C.frame.select(C[key].alias("__key"))
    kept = M.frame.join(keys, M[key] == F.col("__key"), "left_semi")
    return M.restore(kept)
