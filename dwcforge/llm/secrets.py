"""Secrets in text, told from copied examples by who else has them.

Patterns find candidates. How many owners and repositories hold the same value
then separates a key pasted everywhere (documentation, a licence hash) from one
that belongs to somebody and may be live.
"""

from __future__ import annotations

import re
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import add_columns, quoted, written

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
COMMON_OWNERS = 3

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
_MIXED = (re.compile(r"[0-9]"), re.compile(r"[a-z]"), re.compile(r"[A-Z]"))


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and a digest of the value of each candidate."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    named = sorted((a, b) for a, _, b, _ in found)
    at = 0
    for m in _OPAQUE.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        if (at == len(named) or named[at][0] >= m.end()) and all(p.search(m[0]) for p in _MIXED):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted((a, k, b, blake2b(v.encode(), digest_size=16).hexdigest()) for a, k, b, v in found)


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    text: str = "text",
    common_owners: int = COMMON_OWNERS,
) -> DataFrame:
    """Documents with their ``secrets``, in order of start and kind.

    A secret has ``start`` and ``end`` (code points, end exclusive), ``kind`` (a
    place in KINDS), ``owners`` and ``repositories`` (how many hold the value) and
    ``live``: fewer than ``common_owners`` owners have it. The first three kinds
    stand by their pattern alone and stay whatever their frequency; long mixed
    strings without a name (``opaque``) are reported only if live.

    A null text has no secrets. Null owners count as one owner, and so do null
    repositories. The columns of ``docs`` stay, but for the text and any named
    ``secrets``.
    """
    span = "array<struct<start: long, kind: int, end: long, value: string>>"
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "secrets")]
    found = add_columns(
        docs, F.coalesce(F.col(quoted(text)), F.lit("")), f"secrets {span}",
        lambda: lambda texts: [[candidates(t) for t in texts]], keep=kept,
    )
    found = written(found.withColumn("document row", F.monotonically_increasing_id()), "secrets")
    single = found.filter(F.size("secrets") > 0).select(
        "document row", F.col(quoted(owner)).alias("owner"), F.col(quoted(repository)).alias("repository"),
        F.explode("secrets").alias("secret"),
    )
    # Distinct holders first, so that a value pasted everywhere is counted from few rows.
    held = (
        single.select(F.col("secret.value").alias("value"), "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = (
        single.select("document row", "secret.*").join(held, "value")
        .withColumn("live", F.col("owners") < common_owners)
        .filter(F.col("live") | (F.col("kind") < KINDS.index("opaque")))
        .groupBy("document row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("secrets"))
    )
    none = F.expr("cast(array() as array<struct<start: bigint, kind: int, end: bigint, owners: bigint, repositories: bigint, live: boolean>>)")
    return (
        found.drop("secrets").join(judged, "document row", "left").drop("document row")
        .withColumn("secrets", F.coalesce("secrets", none))
    )


def span_list(spans: str):
    """The spans as text: kind:start:end, comma-joined."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")
