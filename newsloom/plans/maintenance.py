"""Queries that run a maintenance or repair job and return the resulting tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from newsloom.jobs import maintenance, repair, tiering
from newsloom.plans.common import (
    PARTITION_BY_DAY,
    CLOCK,
    HOT_CUTOFF,
    RETENTION,
    IMPORT_APPEND_COUNT,
    import_analytics_table,
    import_hot_table,
    create_scratch_warehouse,
    read_topic_dump,
    with_outcome,
)
from newsloom.schemas import ARTICLE, HISTORY, POSITION_COLUMNS
from newsloom.sources.datasets import read_dataset


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an analytics table built from multiple appends, and return its rows."""
    table = import_analytics_table(
        create_scratch_warehouse(spark), data_dir, IMPORT_APPEND_COUNT
    )
    maintenance.compact(table)
    return table.read().select(*HISTORY.names, "day")


def batch_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows published on the previous day, and return that batch."""
    history = read_dataset(spark, data_dir, "article_history")
    start, end = maintenance.previous_day(CLOCK)
    batch = maintenance.write_interval(
        history, create_scratch_warehouse(spark), start, end
    )
    return batch.read().select(*HISTORY.names)


def daily_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily maintenance; count rows per partition before, after and in the exported batch."""
    warehouse = create_scratch_warehouse(spark)
    table = import_analytics_table(warehouse, data_dir, IMPORT_APPEND_COUNT)
    rows_before = table.read().withColumn("counted_as", lit("rows_before"))
    batch = maintenance.run_daily_cycle(table, warehouse, CLOCK)
    combined = rows_before.unionByName(
        table.read().withColumn("counted_as", lit("rows_after"))
    )
    combined = combined.unionByName(
        batch.read().withColumn("counted_as", lit("batch_rows"))
    )
    count_columns = ("rows_before", "rows_after", "batch_rows")
    return combined.groupBy("day", "category").agg(
        *[count_if(col("counted_as") == name).alias(name) for name in count_columns]
    )


def analytics_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows older than 365 days from the analytics table, and return the remaining rows."""
    table = import_analytics_table(create_scratch_warehouse(spark), data_dir)
    maintenance.purge_analytics(table, CLOCK, RETENTION.analytics_days)
    return table.read().select(*HISTORY.names, "day")


def hot_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows older than 30 days from the hot table, and return the remaining rows."""
    table = import_hot_table(create_scratch_warehouse(spark), data_dir)
    maintenance.clean_hot_table(table, CLOCK, RETENTION.hot_table_days)
    return table.read(*ARTICLE.names)


def export_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each retention tier to its own directory, and return the exported rows."""
    store = create_scratch_warehouse(spark).tiers()
    history = read_dataset(spark, data_dir, "article_history")
    tiering.export_to_tiers(history, store, CLOCK, RETENTION)
    return store.read().select("tier", "day", *HISTORY.names)


def tier_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the previous day's tiers forward to ``CLOCK``, and count moved rows per message."""
    store = create_scratch_warehouse(spark).tiers()
    history = read_dataset(spark, data_dir, "article_history")
    tiering.export_to_tiers(history, store, CLOCK - timedelta(days=1), RETENTION)
    moved = tiering.roll_over(store, CLOCK, RETENTION)
    return moved.groupBy("ingest_seq", "id", "published", "from_tier", "to_tier").agg(
        count("*").alias("copies")
    )


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the cold and expired rows, restore them, and return the restored table."""
    warehouse = create_scratch_warehouse(spark)
    store = warehouse.tiers()
    target = warehouse.restored()
    history = read_dataset(spark, data_dir, "article_history")
    tiering.export_to_tiers(history, store, CLOCK, RETENTION, tiering.ARCHIVED_TIERS)
    tiering.restore_archive(store, target)
    return target.read().select(*HISTORY.names, "tier")


def drop_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed rows, and return each row with the number of duplicates removed."""
    table = import_analytics_table(
        create_scratch_warehouse(spark, partition_by=PARTITION_BY_DAY), data_dir
    )
    removed_counts = repair.drop_replayed_rows(table).select(
        "ingest_seq", "copies_removed"
    )
    deduplicated = table.read().select(*HISTORY.names)
    return deduplicated.join(removed_counts, "ingest_seq", "left").fillna(
        0, "copies_removed"
    )


def topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the analytics table from the topic, and return the inserted versions."""
    table = import_analytics_table(
        create_scratch_warehouse(spark, partition_by=PARTITION_BY_DAY), data_dir
    )
    inserted = repair.backfill(table, read_topic_dump(spark, data_dir), CLOCK)
    return inserted.select(*POSITION_COLUMNS, *ARTICLE.names)


def hot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the hot table from the analytics table, and return each row with its outcome."""
    table = import_hot_table(create_scratch_warehouse(spark), data_dir)
    existing_ids = table.read("id")
    repair.repair_hot_table(
        table, read_dataset(spark, data_dir, "article_history"), HOT_CUTOFF
    )
    return with_outcome(table, existing_ids, written="revision")


def legacy_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy hot table, and return each row with its migration outcome."""
    warehouse = create_scratch_warehouse(spark)
    return repair.migrate_legacy(
        read_dataset(spark, data_dir, "legacy_articles"),
        read_dataset(spark, data_dir, "article_history"),
        warehouse.migrated(),
        warehouse.rejected_legacy(),
        CLOCK,
    )
