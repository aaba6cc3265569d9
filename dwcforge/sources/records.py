"""Records of delimited files whose quoted fields may hold line breaks, read by many tasks.

A line break is inside a quoted field if an odd number of quotes comes before it in
the file. Spark splits a file at any line, so a task can't know that by itself. A first
scan counts, for each block of a file, its quotes and the records that begin in it,
both if the block begins inside a field and if not. A prefix scan over one row per
block then tells every block how it begins and how many records came before it, and
a second scan puts the lines of each record together. A record that runs on over
the end of its block is joined from its pieces.

The same goes for lines to leave out: they are known by number, and blocks learn the
number of their first line in the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written

# Functions that run inside tasks are sent with the job; executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Up to so many blocks (some 100 bytes each) their table is sent to every task.
BROADCAST_BLOCKS = 100_000

_BLOCK = ["entry", "path", "block"]
_SCANNED = "entry int, path string, block long, lines long, odd int, outside long, inside long"
_PIECES = "entry int, path string, block long, number long, whole boolean, value binary"


def physical_lines(spark: SparkSession, path: str, entry: int) -> DataFrame:
    """Lines of the files under ``path``, as bytes, with the block each was read from."""
    return spark.read.text(path, lineSep="\n").select(
        F.lit(entry).alias("entry"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
        F.monotonically_increasing_id().alias("place"),
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """Rows of one block at a time: its key, whether it is a new one, and the rows."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path, block = batch.column("path"), batch.column("block")
        changed = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1]))
        edges = np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *edges.tolist(), batch.num_rows]):
            part = batch.slice(start, end - start)
            key = tuple(part.column(c)[0].as_py() for c in _BLOCK)
            yield key, key != last, part
            last = key


def _odd_and_filled(lines: pa.Array, kept: np.ndarray, quoted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which lines have an odd number of quotes, and which hold anything."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) if quoted else np.zeros(len(lines), np.int64)
    size = pc.binary_length(lines).to_numpy(zero_copy_only=False)
    only_return = pc.equal(lines, b"\r").to_numpy(zero_copy_only=False)
    return (quotes % 2) * kept, (size > 0) & ~only_return & kept


def _kept(first: int, count: int, skip: np.ndarray) -> np.ndarray:
    return ~np.isin(np.arange(first, first + count), skip)


def scan_blocks(lines: DataFrame, skip: Collection[int], quoted: bool) -> DataFrame:
    """For each block how it begins: ``first_line``, ``begins_inside``, ``ends_inside``, ``earlier`` records."""
    skipped = np.array(sorted(skip), dtype=np.int64)
    order = Window.partitionBy("entry", "path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    def earlier(value):
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    def scan(batches):
        found: list = []
        for key, new, part in _stretches(batches):
            if new:
                found.append([*key, 0, 0, 0, 0])
            row = found[-1]
            first = part.column("first_line")[0].as_py() + row[3]
            odd, filled = _odd_and_filled(part.column("line"), _kept(first, len(part), skipped), quoted)
            inside = (row[4] + np.cumsum(odd) - odd) % 2 == 1
            row[3] += len(part)
            row[4] = int(row[4] + odd.sum()) % 2
            row[5] += int((filled & ~inside).sum())
            row[6] += int((filled & inside).sum())
        names = _SCANNED.replace(",", "").split()[::2]
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        columns = list(zip(*found)) or [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    if len(skipped):
        counts = written(lines.groupBy(*_BLOCK).count(), "lines")
        numbered = _with_blocks(lines, counts.select(*_BLOCK, earlier("count").alias("first_line")))
    else:
        numbered = lines.withColumn("first_line", F.lit(0).cast("long"))
    blocks = numbered.select(*_BLOCK, "first_line", "line").mapInArrow(scan, _SCANNED)
    begins = (earlier("odd") % 2 == 1).alias("begins_inside")
    blocks = blocks.select("*", earlier("lines").alias("first_line"), begins)
    return written(
        blocks.select(
            *_BLOCK, "first_line", "begins_inside", (F.col("begins_inside") != (F.col("odd") == 1)).alias("ends_inside"),
            earlier(F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside"))).alias("earlier"),
        ),
        "blocks",
    )


def _with_blocks(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lines with their block's row, still in the order of the file."""
    if blocks.count() <= BROADCAST_BLOCKS:
        joined = lines.join(F.broadcast(blocks), _BLOCK, "left")
    else:
        joined = lines.join(blocks, _BLOCK, "left").sortWithinPartitions(*_BLOCK, "place")
    if "first_line" not in blocks.columns:
        return joined
    # Scans split a file alike unless the session's settings or cores change in between.
    unknown = F.raise_error(F.concat(F.lit("the scans split a file differently; read it again: "), "path"))
    return joined.withColumn("first_line", F.coalesce("first_line", unknown.cast("long")))


def _pieces(lines: DataFrame, skip: Collection[int], quoted: bool) -> DataFrame:
    """Records and pieces of records with their numbers in the file, from 0."""
    skipped = np.array(sorted(skip), dtype=np.int64)

    def assemble(batches):
        key, held, number, line, inside = None, [], 0, 0, False
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        names = _PIECES.replace(",", "").split()[::2]

        def batch_of(numbers, whole, values):
            columns = [*([k] * len(values) for k in key), numbers, whole, values]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for own, new, part in _stretches(batches):
            if new:
                if held:
                    yield batch_of([number], [False], [b"\n".join(held)])
                key, held, line = own, [], part.column("first_line")[0].as_py()
                inside = part.column("begins_inside")[0].as_py()
                number = part.column("earlier")[0].as_py() - inside
                whole = not inside
            kept = _kept(line, len(part), skipped)
            odd, filled = _odd_and_filled(part.column("line"), kept, quoted)
            line += len(part)
            numbers, wholes, values = [], [], []
            for text, toggles, some, wanted in zip(part.column("line").to_pylist(), odd.tolist(), filled.tolist(), kept.tolist()):
                if not wanted or not (inside or some):
                    continue
                held.append(text.removesuffix(b"\r"))
                inside ^= bool(toggles)
                if not inside:
                    numbers.append(number)
                    wholes.append(whole)
                    values.append(b"\n".join(held))
                    held, whole = [], True
                    number += 1
            if values:
                yield batch_of(numbers, wholes, values)
        if held:
            yield batch_of([number], [False], [b"\n".join(held)])

    columns = [*_BLOCK, "line", "first_line", "begins_inside", "earlier"]
    return lines.select(*columns).mapInArrow(assemble, _PIECES)


class Records:
    """Records of the files under a list of paths: ``entry`` (place in the list), ``path``, ``number``, ``value``.

    Numbers count from 0 in each file; values are bytes. Lines whose number (from 0)
    is in ``skip`` are left out first, whatever they hold. Blank lines outside of
    quotes make no record. Lines end in a line feed, with or without a carriage
    return before it; within a record they are joined by a line feed. With
    ``quoted`` false every line is a record.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str], skip: Collection[int] = (), quoted: bool = True):
        self.skip, self.quoted = skip, quoted
        self.lines = [physical_lines(spark, path, i) for i, path in enumerate(paths)]
        self.blocks = scan_blocks(reduce(DataFrame.unionAll, self.lines), skip, quoted)

    def read(self, entries: Collection[int], blocks: str = "true") -> DataFrame:
        """The records of some entries; ``blocks`` is a condition on the blocks to look at."""
        lines = reduce(DataFrame.unionAll, (self.lines[i] for i in entries))
        known = _with_blocks(lines, self.blocks.filter(F.col("entry").isin(*entries))).filter(blocks)
        columns = ["entry", "path", "number"]
        whole = _pieces(known, self.skip, self.quoted).filter("whole").select(*columns, "value")
        if not self.quoted:
            return whole
        # Only blocks with a record across their border are looked at again.
        pieces = _pieces(known.filter("begins_inside or ends_inside"), self.skip, self.quoted).filter("not whole")
        joined = pieces.groupBy(*columns).agg(F.array_sort(F.collect_list(F.struct("block", "value"))).alias("parts"))
        text = F.expr("aggregate(slice(parts, 2, size(parts)), parts[0].value, (all, part) -> concat(all, unhex('0A'), part.value))")
        return whole.unionAll(joined.select(*columns, text.alias("value")))

    def first(self) -> dict[int, bytes]:
        """The first record of each entry that has any."""
        some = self.read(range(len(self.lines)), "earlier = 0 or earlier = 1 and begins_inside").filter("number = 0")
        firsts = some.groupBy("entry").agg(F.min_by("value", "path").alias("value")).collect()
        return {r.entry: bytes(r.value) for r in firsts}
