"""Shared startup, checkpoint recovery and exactly-once batch handling for streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cauriflow.session import parallelism
from cauriflow.sources.files import is_local_path
from cauriflow.sources.table_set import TableSet, Update

# For queries whose state grows with the data: RocksDB stores it on disk instead of the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For queries that emit nothing when only the watermark advances.
SKIP_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On a mounted file system, renames are atomic and Hadoop writes its own checksums. Spark's
# defaults would spawn a dozen shell commands for every checkpoint file there.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint and output location, and its trigger interval.

    Without an `interval`, such as "1 minute", the job processes all available data and stops.
    Restarting with the same folder resumes from its checkpoints.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, output: str) -> str:
        return f"{self.folder}/{output}"

    def start(
        self,
        writer: DataStreamWriter,
        output: str,
        settings: dict[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query. `settings` apply only to this query and never override session values.

        The number of state partitions is fixed on the first run and cannot change, so it
        defaults to the cluster's core count instead of Spark's 200.
        """
        default_conf = {"spark.sql.shuffle.partitions": str(parallelism(self.spark))}
        if is_local_path(self.spark, self.folder):
            default_conf |= _MOUNTED_CHECKPOINT_CONF
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.path(f"_checkpoints/{output}")
        with _temporary_conf_defaults(self.spark, default_conf | (settings or {})):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )

    def append(
        self, df: DataFrame, output: str, settings: dict[str, str] | None = None
    ) -> StreamingQuery:
        """Append a stream to a Parquet sink, whose metadata log ensures exactly-once output."""
        writer = df.writeStream.format("parquet").option("path", self.path(output))
        return self.start(writer, output, settings)

    def appended(self, output: str) -> DataFrame:
        """Read all rows appended to an output by committed batches."""
        return self.spark.read.parquet(self.path(output))

    @cached_property
    def tables(self) -> TableSet:
        """The output tables that the job updates in place."""
        return TableSet(self.spark, self.folder)

    def update_tables(
        self,
        df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, Update], None],
        settings: dict[str, str] | None = None,
        on_published: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Update the tables with `process_batch` exactly once per batch of new or changed rows.

        The batch id is committed together with the changes. If the job stops before Spark marks
        the batch as complete, the redelivered batch is recognised by its id and not reapplied.
        """
        last_batch_key = f"last_batch_of_{output}"

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if self.tables.current().notes.get(last_batch_key) == batch_id:
                # The query's state only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.tables.update() as update:
                process_batch(batch_df, update)
                update.notes[last_batch_key] = batch_id
            if on_published is not None:
                on_published(batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch_once)
        return self.start(writer, output, settings)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
