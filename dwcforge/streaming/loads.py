"""Structured Streaming jobs: keyed loads and the media semi-join as lines arrive.

``start_insert_stream`` loads arriving export lines into a stored table,
inserting only keys not stored yet. Each micro-batch is prepared (cleaned and
keyed) by the caller's function, keeps its earliest line per key, and is
appended through the same anti-join as the batch load. Progress lives in the
checkpoint folder, so a restart resumes after the last committed batch; a batch
replayed after a failure re-runs the anti-join and adds nothing twice. Lines
are expected in arrival order, so the first arrival of a key is its earliest.

``start_media_stream`` publishes arriving media rows whose key is in a fixed
core table: a stream-static left semi join, which never multiplies rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import checkpoint_root
from ..sinks.table import ParquetTable, insert_if_absent

log = logging.getLogger(__name__)


def start_insert_stream(
    spark: SparkSession,
    lines: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    table: str | ParquetTable,
    key: str,
    order: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that inserts each batch's new keys into the stored table."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        prepared = prepare(batch)
        report = insert_if_absent(spark, prepared, table, key, list(order))
        log.info("batch %d: %d rows inserted, %d repeated", batch_id, report.inserted, report.duplicates)

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_media_stream(
    media: DataFrame,
    core: DataFrame,
    sink_path: str,
    checkpoint: str,
    key: str = "occurrenceID",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream writing media rows whose ``key`` is in the fixed ``core`` table."""
    # Every batch reads the keys; as files they need no releasing when the stream ends.
    checkpoint_root(core.sparkSession)
    keys = core.select(F.col(key).alias("__key")).distinct().checkpoint()
    kept = media.join(keys, media[key] == keys["__key"], "left_semi")
    writer = kept.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
