"""Table definitions for the news warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from newsloom.functions.labels import empty_as_null
from newsloom.functions.times import utc_day
from newsloom.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    ARTICLE,
    BATCH_METRICS,
    CELL,
    ENRICHED_ARTICLE,
    LONG,
    POSITION_COLUMNS,
    MESSAGE_POSITION,
    QUARANTINED_MESSAGE,
    STORED_ARTICLE,
    STRING,
    record,
)
from newsloom.settings import Storage
from newsloom.sources.commits import CommitLog
from newsloom.sources.files import SharedFolder
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.table import Table
from newsloom.sources.tiers import TierStore

MAX_VERSIONS = 3


def with_partition_columns(articles_df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC publication date, and convert empty categories to null."""
    return articles_df.withColumns(
        {"day": utc_day(col("published")), "category": empty_as_null(col("category"))}
    )


class AnalyticsTable(Table):
    """Stores every version of every article and derives its partition columns on write."""

    def stage(self, df: DataFrame, as_is: bool = False) -> list[str]:
        return super().stage(with_partition_columns(df), as_is)


class Warehouse:
    """Provides the tables under ``<warehouse>/<namespace>``, one folder per table."""

    def __init__(self, spark: SparkSession, storage: Storage):
        self.spark = spark
        self._storage = storage

    def path(self, name: str) -> str:
        return f"{self._storage.warehouse.rstrip('/')}/{self._storage.namespace}/{name}"

    def consumer_folder(self, name: str) -> str:
        return self.path(f"consumers/{name}")

    def table(self, name: str, schema: StructType, **layout) -> Table:
        compression = self._storage.compression
        return Table(
            self.spark, self.path(name), schema, compression=compression, **layout
        )

    def analytics(self) -> Table:
        """Return the table of all stored messages. Enrichment is null unless added at ingest."""
        return AnalyticsTable(
            self.spark,
            self.path(self._storage.analytics_table),
            ENRICHED_ARTICLE,
            partition_by=self._storage.partition_by,
            sort_by=["published"],
            compression=self._storage.compression,
        )

    def hot(self) -> KeyedTable:
        """Return the table holding the latest record of each recent article, by arrival order.

        A repair increments ``revision``, so it supersedes the original row but not a later arrival.
        """
        return KeyedTable(
            self.spark,
            self.path(self._storage.hot_table),
            record(ARTICLE, ARRIVAL, revision=LONG),
            key=["id"],
            version=ARRIVAL_ORDER,
            tiebreak=["revision"],
            buckets=self._storage.buckets,
        )

    def cells(self) -> KeyedTable:
        """Return the table of each article field's latest versions.

        Messages take precedence over imported puts on ties.
        """
        return KeyedTable(
            self.spark,
            self.path(self._storage.cell_table),
            record(CELL, MESSAGE_POSITION),
            key=["row_key", "qualifier"],
            version=["written_at"],
            tiebreak=[*POSITION_COLUMNS, "put_id"],
            keep=self._storage.cell_versions,
            bucket_by=["row_key"],
            buckets=self._storage.buckets,
        )

    def tiers(self) -> TierStore:
        return TierStore(self.spark, self.path("tiers"), self._storage.archive_format)

    def quarantine(self) -> Table:
        return self.table("quarantine", QUARANTINED_MESSAGE)

    def batch_log(self) -> Table:
        return self.table("batch_log", BATCH_METRICS)

    def enriched(self) -> Table:
        return self.table("enriched_articles", ENRICHED_ARTICLE, partition_by=["day"])

    def restored(self) -> Table:
        return self.table(
            "restored", record(STORED_ARTICLE, tier=STRING), partition_by=["day"]
        )

    def migrated(self) -> Table:
        return self.table("migrated_legacy", ARTICLE)

    def rejected_legacy(self) -> Table:
        return self.table("rejected_legacy", ARTICLE)

    def recent_view(self) -> Table:
        return self.table("recent_articles", record(record(position=LONG), ARTICLE))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders across all tables, including batch and consumer tables."""
        root = SharedFolder(self.spark, self.path(""))
        patterns = ("*", "batches/*", "consumers/*/*")
        logs = [
            log for pattern in patterns for log in root.matching(f"{pattern}/_commits")
        ]
        tables = [
            SharedFolder(self.spark, self.path(log.rpartition("/")[0])) for log in logs
        ]
        return [path for table in tables for path in CommitLog(table).unused_folders()]
