"""Benchmark decontamination: find and remove test passages in training documents.

Benchmark items are cut into windows of consecutive normalised words. The
windows' hashes are broadcast; every document is scanned once for them, and a
hit counts only if its words equal those of the window.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import add_columns, quoted

WINDOW = 10
BLOCK_WINDOWS = 200_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_SPAN = "struct<word: bigint, to_word: bigint, start: bigint, end: bigint>"
_FIELDS = f"n_words long, items array<string>, spans array<{_SPAN}>"
# Ranges found by two scans, in order, with overlapping ones made one.
_UNITED = f"""
aggregate(array_sort(concat(`known spans`, spans)), cast(array() as array<{_SPAN}>), (done, x) ->
  if(size(done) > 0 and element_at(done, -1).to_word >= x.word,
     concat(slice(done, 1, size(done) - 1), array(named_struct(
       'word', element_at(done, -1).word,
       'to_word', greatest(element_at(done, -1).to_word, x.to_word),
       'start', element_at(done, -1).start,
       'end', greatest(element_at(done, -1).end, x.end)))),
     concat(done, array(x))))
"""
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def item_windows(text: bytes | None, width: int) -> set[tuple[bytes, ...]]:
    """The windows of an item: runs of ``width`` words, or all its words if it has fewer."""
    words = _WORD.findall((text or b"").lower())
    if len(words) <= width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width))))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as long as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, 1 << 21)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                table = np.full(size, base, dtype=np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash each run values[start:end], the same wherever the run stands."""
    powers.reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers.up[: len(values)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers.down[starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX


def window_tables(owners: dict[tuple[bytes, ...], list[str]]) -> list[tuple]:
    """For each window length: the length, sorted hashes, and a bitmap of their first bits."""
    tables = []
    for length in sorted({len(w) for w in owners}):
        text = b" ".join(b" ".join(w) for w in owners if len(w) == length)
        words = words_of(np.frombuffer(text, dtype=np.uint8), Powers())[2]
        firsts = np.arange(0, len(words), length)
        hashes = np.unique(run_hashes(words, firsts, firsts + length, Powers()))
        shift = np.uint64(64 - max(16, (16 * len(hashes)).bit_length()))
        seen = np.zeros(1 << (64 - int(shift)), dtype=bool)
        seen[hashes >> shift] = True
        tables.append((length, hashes, shift, seen))
    return tables


def find_windows(words: np.ndarray, tables: list[tuple], powers: Powers) -> list[tuple[int, int]]:
    """First word and length of every run of words whose hash is that of a window."""
    found = []
    for length, hashes, shift, seen in tables:
        firsts = np.arange(max(0, len(words) - length + 1))
        runs = run_hashes(words, firsts, firsts + length, powers)
        near = np.flatnonzero(seen[runs >> shift])
        at = np.minimum(np.searchsorted(hashes, runs[near]), len(hashes) - 1)
        found += [(int(i), length) for i in near[hashes[at] == runs[near]]]
    return found


def words_of(text: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of lower-case bytes."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = _IN_WORD[text]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, run_hashes(text.astype(np.uint64) + np.uint64(1), starts, ends, powers)


def scan(texts: list[bytes | None], owners: dict, tables: list[tuple], powers: Powers) -> list[list]:
    """Word count, items and hit ranges of each text."""
    texts = [t or b"" for t in texts]
    raw = b"\n".join(texts)
    text = _LOWER[np.frombuffer(raw, dtype=np.uint8)]
    starts, ends, words = words_of(text, powers)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    first_word = np.searchsorted(starts, begins)
    lowered = text.tobytes()
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    items: list[set] = [set() for _ in texts]
    for i, length in find_windows(words, tables, powers):
        doc = int(np.searchsorted(first_word, i, "right")) - 1
        if i + length > first_word[doc + 1]:
            continue
        named = owners.get(
            tuple(lowered[a:b] for a, b in zip(starts[i : i + length], ends[i : i + length]))
        )
        if named is not None:
            hit[i] += 1
            hit[i + length] -= 1
            items[doc].update(named)
    covered = np.cumsum(hit)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(covered)])
    n_hit = before[first_word[1:]] - before[first_word[:-1]]
    spans: list[list] = [[] for _ in texts]
    for doc in np.flatnonzero(n_hit):
        low, high = first_word[doc], first_word[doc + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[low:high], [0]]).astype(np.int8)))
        spans[doc] = [
            (int(a), int(b), int(starts[low + a] - begins[doc]), int(ends[low + b - 1] - begins[doc]))
            for a, b in edges.reshape(-1, 2)
        ]
    return [np.diff(first_word).tolist(), [sorted(s) for s in items], spans]


def _blocks(items: DataFrame, item_id: str, item_text: str, width: int, limit: int):
    """Windows of the items, in blocks of about ``limit`` windows."""
    owners: dict[tuple[bytes, ...], list[str]] = {}
    rows = items.select(
        F.col(quoted(item_id)).cast("string"), F.col(quoted(item_text)).cast("binary")
    )
    for name, text in rows.toLocalIterator():
        for window in item_windows(bytes(text) if text is not None else None, width):
            owners.setdefault(window, []).extend([] if name is None else [name])
        if len(owners) >= limit:
            yield owners
            owners = {}
    yield owners


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Documents with the benchmark passages that they hold.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted ids of
    the items) and ``spans`` (word and UTF-8 byte ranges of the
    passages, ends exclusive); columns of these names are replaced. Null and wordless texts hold nothing.
    Items without words match nothing; an item whose id is null counts in
    ``n_hit`` and ``spans`` but cannot be named in ``items``.

    A broadcast holds at most about ``block_windows`` windows plus one item's. A
    larger benchmark takes one scan for each such block, so no size is left out.
    """
    spark = docs.sparkSession
    result = None
    for owners in _blocks(items, item_id, item_text, width, block_windows):
        shared = spark.sparkContext.broadcast((owners, window_tables(owners)))

        def prepare(shared=shared):
            powers = Powers()
            return lambda texts: scan(texts, *shared.value, powers)

        known = None if result is None else result.withColumnsRenamed(
            {"items": "known items", "spans": "known spans"}
        )
        result = add_columns(
            docs if known is None else known, F.col(quoted(text)).cast("binary"), _FIELDS, prepare
        )
        if known is not None:
            result = result.withColumns(
                {
                    "items": F.array_sort(F.array_union("known items", "items")),
                    "spans": F.expr(_UNITED),
                }
            ).drop("known items", "known spans")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to_word"] - s["word"])
    return result.withColumn("n_hit", n_hit)


def remove_overlap(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Only the documents that hold no benchmark passage, with their own columns."""
    found = benchmark_overlap(docs.withColumn("document row", F.struct("*")), items, **options)
    return found.filter("n_hit = 0").select("document row.*")
