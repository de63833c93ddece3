"""Base classes for topic consumers: query lifecycle, checkpointing and exactly-once writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsloom.jobs.maintenance import compact
from newsloom.session import is_local_mode, session_defaults
from newsloom.settings import Source
from newsloom.sources.commits import BatchMark
from newsloom.sources.files import SharedFolder
from newsloom.sources.table import Table
from newsloom.sources.topic import record_files_to_skip, open_topic

BATCHES_PER_COMPACTION = 100

# State grows with the topic, so keep it on disk and use changelog checkpointing.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.05


class Consumer(ABC):
    """A named streaming query over the topic, checkpointed in ``folder``.

    Subclasses define the query in :meth:`transform` and write each micro-batch in :meth:`store`.
    After a failure Spark replays the last batch, and its batch mark lets tables skip writes they
    have already committed. The mark identifies the checkpoint, so batches from a new checkpoint,
    whose ids restart at zero, are never mistaken for replays.
    """

    name = "consumer"
    output_mode = "append"
    sql_defaults: dict[str, str] = {}

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.progress = SharedFolder(spark, f"{folder}/checkpoint")

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return messages_df

    @abstractmethod
    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        """Write one micro-batch. Stateful queries must consume the entire batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output the consumer has stored so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query in the background, using ``availableNow`` if no interval is given."""
        metadata = self._first_start()
        stream_df = self.transform(
            open_topic(self.spark, self.source, metadata["skipped"])
        )
        writer = (
            stream_df.writeStream.queryName(f"{self.name}-{metadata['writer'][:8]}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.progress.path)
            .foreachBatch(
                lambda df, batch_id: self.store(
                    df, BatchMark(metadata["writer"], batch_id)
                )
            )
        )
        if trigger_interval:
            writer = writer.trigger(processingTime=trigger_interval)
        else:
            writer = writer.trigger(availableNow=True)
        defaults: dict[str, object] = dict(self.sql_defaults)
        if is_local_mode(self.spark):
            # Every partition has a state store to commit, and Spark never coalesces them.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, defaults):
            return writer.start()

    def run(
        self,
        trigger_interval: str | None = None,
        on_poll: Callable[[], None] = lambda: None,
    ) -> None:
        """Start the query and block until it terminates, calling ``on_poll`` on every poll.

        A batch failure or an interrupt stops the query and propagates to the caller.
        """
        query = self.start(trigger_interval)
        try:
            # Poll rather than block in the JVM, so an interrupt raises KeyboardInterrupt.
            while query.isActive:
                on_poll()
                sleep(_POLL_SECONDS)
            query.awaitTermination()
        finally:
            query.stop()

    def _first_start(self) -> dict:
        """Return the writer id and skip list path, saved on first start and reused on restarts."""
        if self.progress.has_record("first-start"):
            return self.progress.read_record("first-start")
        writer_id = uuid.uuid4().hex
        path = f"{self.progress.path}/skipped-{writer_id}"
        metadata = {
            "writer": writer_id,
            "skipped": record_files_to_skip(self.spark, self.source, path),
        }
        return self.progress.publish_record("first-start", metadata)


class AppendingConsumer(Consumer):
    """A consumer that appends each micro-batch to a table and compacts it periodically."""

    schema: StructType

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        super().__init__(spark, source, folder)
        self.table = Table(spark, f"{folder}/rows", self.schema)

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        self.table.append(batch_df, mark)
        if (mark.batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact(self.table)

    def read(self) -> DataFrame:
        return self.table.read()
