"""Reference time, input readers and scratch table helpers shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from newsloom.jobs.ingest import import_history
from newsloom.operators.versions import get_current_articles
from newsloom.schemas import ARTICLE
from newsloom.scratch import create_scratch_folder
from newsloom.session import ensure_min_parallelism
from newsloom.settings import Retention, Settings, Source, Storage
from newsloom.sources.datasets import dataset_path, read_dataset
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Warehouse

# Queries run as of this fixed timestamp so that their results are reproducible.
CLOCK = datetime(2024, 1, 31, tzinfo=UTC)
RETENTION = Retention()
HOT_CUTOFF = RETENTION.hot_cutoff(CLOCK)

IMPORT_APPEND_COUNT = 4

# Partitioning for jobs that process whole days and never filter by category: far fewer files.
PARTITION_BY_DAY = ("day",)

_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_current_articles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the id and ``columns`` of each article's current version from ``article_history``."""
    return get_current_articles(
        read_dataset(spark, data_dir, "article_history"), *columns
    )


def read_repartitioned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``article_history`` with enough partitions to process its text on all cores."""
    return ensure_min_parallelism(read_dataset(spark, data_dir, "article_history"))


def read_topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_news`` as a single batch with enough partitions to parse it on all cores."""
    return ensure_min_parallelism(read_dataset(spark, data_dir, "raw_news"))


def topic(spark: SparkSession, data_dir: str) -> Source:
    """Build a source that streams ``raw_news`` from the start, in batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return Source(
        dataset_path(data_dir, "raw_news"),
        format="parquet",
        start_position="earliest",
        options={"maxBytesPerTrigger": str(batch_bytes)},
    )


def create_scratch_storage(spark: SparkSession, **layout) -> Storage:
    return Storage(create_scratch_folder(spark, "warehouse"), **layout)


def create_scratch_warehouse(spark: SparkSession, **layout) -> Warehouse:
    return Warehouse(spark, create_scratch_storage(spark, **layout))


def build_ingest_settings(
    spark: SparkSession, data_dir: str, storage: Storage, **choices
) -> Settings:
    return Settings(storage, topic(spark, data_dir), clock=CLOCK, **choices)


def import_analytics_table(
    warehouse: Warehouse, data_dir: str, append_count: int = 1
) -> Table:
    """Load ``article_history`` into the warehouse's analytics table and return the table."""
    table = warehouse.analytics()
    import_history(
        read_dataset(warehouse.spark, data_dir, "article_history"), table, append_count
    )
    return table


def import_hot_table(warehouse: Warehouse, data_dir: str) -> KeyedTable:
    """Upsert ``hot_articles`` into the warehouse's hot table and return the table."""
    table = warehouse.hot()
    table.upsert_distinct(read_dataset(warehouse.spark, data_dir, "hot_articles"))
    return table


def with_outcome(table: KeyedTable, initial_rows: DataFrame, written: str) -> DataFrame:
    """Label each hot table article as ``kept``, ``updated`` or ``inserted`` since the import.

    ``written`` names a column that is null for imported rows and set for rows written later.
    """
    outcome = (
        when(col(written).isNull(), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return (
        table.read()
        .join(initial_rows.select("id", lit(True).alias("existed")), "id", "left")
        .select(*ARTICLE.names, outcome.alias("outcome"))
    )
