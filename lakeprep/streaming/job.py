"""Shared infrastructure for streaming jobs: checkpointing, output tables and query execution."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakeprep.session import scoped_settings, get_io_parallelism
from lakeprep.sinks.tables import MicroBatchTable, UpsertTable, append_missing
from lakeprep.sources.paths import qualify_path, escape_glob
from lakeprep.workspace import own_scratch

# There is no watermark to drop late data, so state is never evicted and must be kept off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With this format, a stream-stream join opens one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_LOG_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that keeps its checkpoint and output tables under ``folder`` on shared storage.

    Without ``interval``, a run processes the available data and stops. With ``interval`` (in seconds),
    it keeps polling. A later run on the same folder resumes from the checkpoint, with exactly-once
    semantics.
    """

    spark: SparkSession
    folder: str
    interval: int | None = None

    def table(self, name: str, schema: StructType | str) -> MicroBatchTable:
        """Return the job's output table ``name``."""
        return MicroBatchTable(self.spark, f"{self.folder}/{name}", schema)

    def arrivals(self, listing: DataFrame) -> DataFrame:
        """Append unseen files from ``listing`` to the job's arrival log and return the log as a stream."""
        files = listing.select("object_key", "last_modified", "size_bytes")
        log_path = f"{self.folder}/arrivals"
        append_missing(
            files, qualify_path(self.spark, log_path), ["object_key"], lit(True)
        )
        reader = self.spark.readStream.schema(files.schema).option(
            "maxBytesPerTrigger", _LOG_BYTES_PER_BATCH
        )
        return reader.parquet(escape_glob(log_path))

    def in_turns(self, poll: Callable[[StreamJob], DataFrame]) -> DataFrame:
        """Call ``poll`` with an ``availableNow`` copy of this job, repeating after each ``interval`` if set."""
        while True:
            with own_scratch(self.spark):
                result = poll(replace(self, interval=None))
            if not self.interval:
                return result
            time.sleep(self.interval)

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch of ``stream`` to ``write_batch``, which must tolerate replayed batches."""

        def write_batch_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
            with own_scratch(self.spark):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": f"{self.interval} seconds"}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_batch_with_scratch)
            .trigger(**trigger)
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_io_parallelism(self.spark))
        }
        with scoped_settings(self.spark, _STATE_SETTINGS | shuffle_settings):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        query.awaitTermination()

    def append_to(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the stream's rows to the table ``name``, and return the table."""
        table = self.table(name, stream.schema)
        self.run(stream, table.write)
        return table.read()

    def keep_updated(
        self, name: str, aggregate: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming ``aggregate`` into the table ``name`` on ``key_columns``, and return the table."""
        table = UpsertTable(
            self.spark, f"{self.folder}/{name}", aggregate.schema, key_columns
        )
        self.run(aggregate, table.write, mode="update")
        return table.read()
