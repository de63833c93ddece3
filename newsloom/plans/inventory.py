"""Queries that report on the state of the stores and the ingest pipeline."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import inventory
from newsloom.operators.reconciliation import find_store_differences
from newsloom.operators.versions import stored_messages
from newsloom.plans.common import CLOCK, HOT_CUTOFF, RETENTION
from newsloom.sources.datasets import read_dataset
from newsloom.sources.warehouse import with_partition_columns


def _read_history_with_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.with_tier(
        read_dataset(spark, data_dir, "article_history"), CLOCK, RETENTION
    )


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analytics partition sizes by day and category, to identify compaction candidates."""
    history = read_dataset(spark, data_dir, "article_history")
    return inventory.partition_sizes(with_partition_columns(history))


def assign_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a retention tier to each stored message without moving any data."""
    return stored_messages(
        _read_history_with_tier(spark, data_dir), "published", "tier"
    )


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and articles in each retention tier, per category and in total."""
    return inventory.tier_sizes(_read_history_with_tier(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article, URL and author counts per day, per tier and overall."""
    return inventory.estimated_distinct_counts(_read_history_with_tier(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the batch log against the analytics table for lost, incomplete and replayed batches."""
    batch_log = read_dataset(spark, data_dir, "batch_log")
    return inventory.audit_batches(
        batch_log, read_dataset(spark, data_dir, "article_history")
    )


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily batch throughput and count attempts that exceeded the trigger interval."""
    return inventory.daily_throughput(read_dataset(spark, data_dir, "batch_log"))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hot table against the analytics table, and return the differences."""
    hot = read_dataset(spark, data_dir, "hot_articles")
    return find_store_differences(
        hot, read_dataset(spark, data_dir, "article_history"), HOT_CUTOFF
    )
