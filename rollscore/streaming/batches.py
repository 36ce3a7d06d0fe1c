"""Helpers for running streaming queries in micro-batches."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from rollscore.sources.published import PublishedTable

# Queries in ``update`` mode hold a state row per voter or record, so keep their state on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and retention options for a streaming job.

    Attributes:
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the job
            stops after processing the available files.
        keep_versions: Number of versions a run retains for tables that are rewritten on every
            batch. Defaults to all.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    keep_versions: int | None = None


AVAILABLE_NOW = Pace()


def run_micro_batches(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    table: PublishedTable,
    options: Pace,
) -> None:
    """Pass each micro-batch and its ID to ``write_batch``, which must be idempotent on replay.

    The stream is expected to come from ``create_file_stream_reader``, so it has its own session.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", posixpath.join(table.path, "checkpoint"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    _set_defaults(stream.sparkSession, output_mode)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires ``update`` mode.

    Streaming ``dropDuplicates`` would send all duplicates of a row to one task, whereas this
    aggregates them before the shuffle. A row is new if it has appeared only in the current batch.
    Batches are identified by their timestamp, which is stable across replays.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    seen = timestamped.groupBy(*stream.columns).agg(
        expr("min(_batch) = max(_batch) AS _new")
    )
    return seen.where("_new").drop("_new")


def _set_defaults(session: SparkSession, output_mode: str) -> None:
    """Apply the output mode's defaults for config keys that are unset in the stream's session."""
    defaults = {
        "update": _ROCKSDB_STATE_CONF,
        "complete": {
            "spark.sql.shuffle.partitions": str(session.sparkContext.defaultParallelism)
        },
    }
    for key, value in defaults.get(output_mode, {}).items():
        if session.conf.get(key, None) is None:
            session.conf.set(key, value)
