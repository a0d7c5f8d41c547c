"""Base classes and helpers for checkpointed streaming jobs with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termloom.plans.settings import overridden
from termloom.plans.sizes import shuffle_partitions
from termloom.sources.stored_tables import AppendTable

# State grows with the corpus and never expires, so store it on disk rather than on the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Aggregating counts takes about 40x their shuffle size in memory, so keep partitions small. Batch
# size is capped per core, and this many partitions keep even the largest batch within the target.
_SHUFFLED_BYTES_PER_TASK = 8 << 20
_PARTITIONS_PER_CORE = 64


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and results in ``folder``, shared by all nodes.

    A new job on the same folder resumes from the checkpoint. Spark then replays the in-flight
    batch, which the stored tables deduplicate by its label.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _use_default_settings(stream.sparkSession, _STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return :meth:`current`."""
        self.start(stream).awaitTermination()
        return self.current()

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""


class TableStreamJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any stateful transformations. Their updated rows form each micro-batch."""
        return stream

    @abstractmethod
    def _apply(self, batch: DataFrame, label: str) -> None:
        """Commit the changes from ``batch`` under ``label``."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._prepare(stream).writeStream.outputMode("update")
        return writer.foreachBatch(self._apply_in_small_tasks)

    def _apply_in_small_tasks(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        min_partitions = spark.sparkContext.defaultParallelism * _PARTITIONS_PER_CORE
        n_partitions = max(shuffle_partitions(spark), min_partitions)
        aqe_settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        }
        with overridden(spark, aqe_settings):
            self._apply(batch, f"batch-{batch_id}")


def current_batch_id() -> Column:
    """Return a column with each row's micro-batch id. A replayed batch keeps the same id."""

    def get_batch_ids(rows: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(rows))

    return F.arrow_udf(get_batch_ids, "long")(F.lit(True))


def append_stateful(table: AppendTable, rows: DataFrame, label: str) -> None:
    """Append the output of a stateful operator.

    An already committed batch goes to the noop sink, as its replay must still update the state.
    """
    if table.has(label):
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several actions, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` the user has not set. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
