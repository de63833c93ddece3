"""Streaming services that ingest the topic into the warehouse tables."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from newsloom.jobs.ingest import ArticleWriter
from newsloom.operators.parsing import parse_messages, sorts_after_cutoff
from newsloom.operators.versions import get_latest_messages, messages_to_puts
from newsloom.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    CONTENT_FIELDS,
    WIRE_ARTICLE,
    record,
)
from newsloom.scratch import cached
from newsloom.session import ensure_min_parallelism
from newsloom.settings import Settings
from newsloom.sources.commits import BatchMark
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.warehouse import Warehouse
from newsloom.streaming.consumer import Consumer

logger = logging.getLogger(__name__)


class _Service(Consumer):
    """A consumer configured by :class:`Settings` that routes rows by batch processing time."""

    def __init__(self, spark: SparkSession, settings: Settings, name: str):
        self.name = name
        self.settings = settings
        self.warehouse = Warehouse(spark, settings.storage)
        super().__init__(spark, settings.source, self.warehouse.consumer_folder(name))

    def batch_times(self, mark: BatchMark) -> tuple[datetime, datetime]:
        """Return the batch's processing time and hot cutoff.

        Both are saved on the first attempt so that replays are deterministic.
        """
        now = self.settings.now()
        cutoff = self.settings.retention.hot_cutoff(now)
        proposed = {"clock": now.isoformat(), "cutoff": cutoff.isoformat()}
        saved = self.progress.publish_record(f"times/{mark.batch_id}", proposed)
        return datetime.fromisoformat(saved["clock"]), datetime.fromisoformat(
            saved["cutoff"]
        )


class Ingest(_Service):
    """Streams the topic through an :class:`ArticleWriter`, storing each message exactly once.

    Periodic compaction keeps the folder count proportional to data volume, not batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        is_purge_due: Callable[[], bool] = lambda: False,
    ):
        super().__init__(spark, settings, settings.name)
        self.writer = ArticleWriter(spark, settings, is_purge_due)

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        self.writer.write(batch_df, *self.batch_times(mark), mark)
        if (mark.batch_id + 1) % self.settings.storage.compact_every == 0:
            self.writer.compact()

    def read(self) -> DataFrame:
        """Return per-batch metrics. The articles are stored in the tables of ``writer``."""
        return self.writer.batch_log.read()


class RawHotIngest(_Service):
    """Upserts the latest hot message per id, keeping all fields as raw strings.

    Timestamps are not parsed: a message is hot if its ``published`` string sorts at or after the
    cutoff.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings, f"{settings.name}_verbatim")
        self.table = KeyedTable(
            spark,
            self.warehouse.path("hot_verbatim"),
            record(WIRE_ARTICLE, ARRIVAL),
            key=["id"],
            version=ARRIVAL_ORDER,
            buckets=settings.storage.buckets,
        )

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        _, cutoff = self.batch_times(mark)
        is_hot = sorts_after_cutoff(col("published"), cutoff)
        with cached(
            parse_messages(ensure_min_parallelism(batch_df)).select(
                *self.table.schema.names
            )
        ) as parsed_df:
            total_count, hot_count = parsed_df.agg(count("*"), count_if(is_hot)).first()
            if hot_count:
                self.table.upsert(
                    parsed_df.filter(is_hot & col("id").isNotNull()), mark
                )
        logger.info(
            "batch %d: %d messages, %d hot", mark.batch_id, total_count, hot_count
        )

    def read(self) -> DataFrame:
        return self.table.read(*WIRE_ARTICLE.names)


class CellIngest(_Service):
    """Upserts each article field into the cell table, which retains the latest few versions."""

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings, f"{settings.name}_cells")
        self.table = self.warehouse.cells()
        self.table.create_if_absent()

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return parse_messages(messages_df).select(*ARRIVAL.names, "id", *CONTENT_FIELDS)

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        # All puts from one message share a timestamp and therefore a rank. Ranking before exploding
        # shuffles the id and arrival columns once per message instead of once per field.
        latest_df = get_latest_messages(batch_df, self.settings.storage.cell_versions)
        self.table.upsert_distinct(messages_to_puts(latest_df, "version_rank"), mark)

    def read(self) -> DataFrame:
        ranked_df = self.table.read_ranked()
        return ranked_df.select(
            *self.table.key, "version_rank", "written_at", "cell_value"
        )
