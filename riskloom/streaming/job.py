"""Streaming jobs that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from riskloom.arrow import map_batches
from riskloom.runtime import cached, session_settings
from riskloom.sources.changes import BatchedTable
from riskloom.sources.ledger import KeyLedger
from riskloom.sources.output import Tables
from riskloom.sources.scratch import ScratchDir

KEY_RETENTION_SETTING = "spark.riskloom.keyMemory"

# Unless the session overrides these, store state off-heap in RocksDB and evict it only in micro-batches with input.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` handler and output tables.

    Spark checkpoints offsets and state under ``out_dir`` and replays an incomplete micro-batch with the same ID.
    ``BatchedTable`` writes are idempotent, so restarting a job neither loses nor duplicates data.
    """

    rows: DataFrame
    write: Callable[[DataFrame, int], object]
    tables: Mapping[str, BatchedTable]
    out_dir: str
    mode: str = "update"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"); if omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.mode).option(
            "checkpointLocation", f"{self.out_dir}/progress"
        )
        spark = self.rows.sparkSession
        with session_settings(
            spark,
            {
                name: spark.conf.get(name, default)
                for name, default in _STATE_STORE_DEFAULTS.items()
            },
        ):
            return writer.foreachBatch(self.write).trigger(**trigger).start()

    def catch_up(self) -> Tables:
        """Process all available input and return the updated output tables."""
        self.start().awaitTermination()
        return self.current()

    def current(self) -> Tables:
        """Return the current snapshot of each output table."""
        return {
            name: table.read(self.rows.sparkSession)
            for name, table in self.tables.items()
        }


def build_upsert_job(
    stream_df: DataFrame, out_dir: str, table_name: str, key_cols: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a stream into ``table_name``, keeping the latest row per key."""
    table = BatchedTable(f"{out_dir}/{table_name}", stream_df.schema, key_cols)
    return StreamJob(stream_df, table.write, {table_name: table}, out_dir)


def build_deduplication_job(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    write_batch: Callable[[DataFrame, int], object],
    tables: Mapping[str, BatchedTable],
    out_dir: str,
) -> StreamJob:
    """Build a job that passes each key to ``write_batch`` once, regardless of late or duplicate arrivals.

    Streaming state only deduplicates keys that arrived within ``spark.riskloom.keyMemory`` (ten minutes by default),
    so its size depends on the input rate rather than the age of the stream. The remaining rows are checked
    against a ledger of all previously seen keys, stored in the ``keys`` directory.
    """
    ledger = KeyLedger(f"{out_dir}/keys", stream_df.select(*key_cols).schema)

    def write_unseen(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch: the ledger self-joins it, and one side would miss a cache and rerun the stateful operator.
        with ScratchDir(batch_df.sparkSession, "batch") as scratch:
            with cached(ledger.unseen(scratch.store(batch_df), batch_id)) as unseen_df:
                write_batch(unseen_df, batch_id)
                ledger.record(unseen_df, batch_id)

    return StreamJob(
        _drop_recent_duplicates(stream_df, key_cols),
        write_unseen,
        tables,
        out_dir,
        "append",
    )


def _drop_recent_duplicates(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate within a watermark on arrival time rather than event time, so late rows are never discarded.

    Stateful deduplication shuffles all rows with the same key to one task. Each Arrow batch is therefore
    deduplicated locally first, which reduces skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_place", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed_keys.group_by(key_cols)
                .aggregate([("_place", "min")])["_place_min"]
                .combine_chunks()
            )

    retention = stream_df.sparkSession.conf.get(KEY_RETENTION_SETTING, "10 minutes")
    timestamped_df = map_batches(
        stream_df, deduplicate_batches, stream_df.schema
    ).withColumn("_arrived_at", current_timestamp())
    return (
        timestamped_df.withWatermark("_arrived_at", retention)
        .dropDuplicatesWithinWatermark(list(key_cols))
        .drop("_arrived_at")
    )
