"""Token files: all ids in one array, with Elias-Fano coded document boundaries.

A file holds segments of documents in ascending id order. A segment is one
16-bit array of ids and the ends of its documents in Elias-Fano form: the low
bits of each end side by side, the high bits as gaps in unary. That takes about
two bits a document more than the low bits, and any end can be looked up alone.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import once_per_worker, quoted, shared_path, slices
from .words import WordEncoder, default_tokenizer, read_tokenizer

END_ID = 1
SEGMENT = (
    "part int, segment int, doc_ids array<long>, n_tokens long, low_bits int, "
    "lows binary, highs binary, tokens binary"
)

_ONES = np.array([i.bit_count() for i in range(256)])


class EliasFano:
    """A rising sequence of numbers, looked up by place."""

    def __init__(self, size: int, low_bits: int, lows: bytes, highs: bytes) -> None:
        self.size, self.low_bits = size, low_bits
        self.lows = np.frombuffer(lows, dtype=np.uint8)
        self.highs = np.frombuffer(highs, dtype=np.uint8)
        self.before = np.cumsum(_ONES[self.highs])  # ones up to each byte, for select

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        size = len(values)
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + size if size else 0, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(size)] = 1
        lows = np.packbits(low.astype(np.uint8), bitorder="little").tobytes()
        return cls(size, low_bits, lows, np.packbits(high, bitorder="little").tobytes())

    def select(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        byte = np.searchsorted(self.before, places, "right")
        rest = places - (self.before[byte] - _ONES[self.highs[byte]])
        bits = np.unpackbits(self.highs[byte, None], axis=1, bitorder="little")
        bit = np.argmax(np.cumsum(bits, axis=1) > rest[:, None], axis=1)
        at = places[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.lows[at >> 3] >> (at & 7)).astype(np.int64) & 1 if self.low_bits else np.zeros((len(places), 0), np.int64)
        return ((byte * 8 + bit - places) << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)


def write_tokens(
    docs: DataFrame,
    path: str,
    text: str = "text",
    doc_id: str = "doc_id",
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Encode every text, append ``end_id`` to each, and write the token files.

    Documents stand in ascending order of id, null ids first, and by a hash of
    the text where ids repeat; a null text is an empty one. Parts are ranges of
    ids, cut by Spark to equal sizes, so no file or task grows with the corpus.
    """
    spark = docs.sparkSession
    # A tokenizer file has a fixed size of a few megabytes.
    shared = spark.sparkContext.broadcast([read_tokenizer(tokenizer_path or default_tokenizer())])
    order = ["id", "tie"]
    rows = docs.select(
        F.col(quoted(doc_id)).cast("long").alias("id"),
        F.xxhash64(quoted(text)).alias("tie"),
        F.col(quoted(text)).cast("binary").alias("text"),
    )

    def segments(batches):
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder, part, number = once_per_worker(shared, WordEncoder), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u2").tobytes()
        for batch in batches:
            for piece in slices(batch, pa.compute.binary_length(batch.column("text"))):
                ids = [x + end for x in encoder.encode(piece.column("text").to_pylist())]
                ends = EliasFano.pack(np.cumsum([len(x) // 2 for x in ids]))
                tokens = b"".join(ids)
                row = {
                    "part": part, "segment": number, "doc_ids": piece.column("id").to_pylist(),
                    "n_tokens": len(tokens) // 2, "low_bits": ends.low_bits,
                    "lows": ends.lows.tobytes(), "highs": ends.highs.tobytes(), "tokens": tokens,
                }
                yield pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))
                number += 1

    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(SEGMENT)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(segments, schema).write.parquet(path)


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Every document in token files: where its ids start among all, how many, and their CRC-32.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.schema(SEGMENT).parquet(path)
    # Sums of segments within their part, and of the parts: one row for each.
    sizes = files.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("part_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("inside")).alias("start")
    )

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size = len(row["doc_ids"])
                ends = EliasFano(size, row["low_bits"], row["lows"], row["highs"]).select(np.arange(size))
                tokens = np.frombuffer(row["tokens"], dtype="<u2").astype("<u4")
                begins = np.concatenate([[0], ends[:-1]])
                sums = [crc32(tokens[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begins),
                        pa.array(ends - begins), pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.join(starts, ["part", "segment"]).mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokens_on_disk(docs: DataFrame, **options) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return what they hold."""
    path = shared_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, **options)
    return read_boundaries(docs.sparkSession, path)
