"""Queries that run a stateful consumer to the end of the topic and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.common import CLOCK, topic
from newsloom.scratch import create_scratch_folder
from newsloom.sources.datasets import read_dataset
from newsloom.streaming.articles import (
    PartitionCounts,
    RecentArticlesConsumer,
    UpdateClassifier,
    LatestVersionsConsumer,
)
from newsloom.streaming.consumer import Consumer
from newsloom.streaming.distinct import MessageDeduplicator, TagWindows
from newsloom.streaming.totals import FeedActivity, FeedTotals, LateArrivals


def _run_consumer(
    spark: SparkSession, data_dir: str, kind: type[Consumer], *arguments
) -> DataFrame:
    consumer = kind(
        spark,
        topic(spark, data_dir),
        create_scratch_folder(spark, kind.name),
        *arguments
    )
    consumer.run()
    return consumer.read()


def stream_storage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of total, hot and malformed messages per feed."""
    return _run_consumer(spark, data_dir, FeedTotals, CLOCK)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of messages that arrived on time or too late for the hot table."""
    return _run_consumer(spark, data_dir, LateArrivals)


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity sessions per feed. Gaps between sessions indicate outages."""
    return _run_consumer(spark, data_dir, FeedActivity)


def stream_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current articles per publication day and category, with all corrections applied."""
    return _run_consumer(spark, data_dir, PartitionCounts)


def stream_keep_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three messages for each article."""
    return _run_consumer(spark, data_dir, LatestVersionsConsumer)


def stream_recent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently published articles, with all corrections applied."""
    return _run_consumer(spark, data_dir, RecentArticlesConsumer)


def stream_classify_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as new, unchanged, a correction or stale against the hot table."""
    snapshot_df = read_dataset(spark, data_dir, "hot_articles")
    return _run_consumer(spark, data_dir, UpdateClassifier, snapshot_df)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that a producer sent more than once."""
    return _run_consumer(spark, data_dir, MessageDeduplicator)


def stream_tag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per 24-hour window, sliding every six hours."""
    return _run_consumer(spark, data_dir, TagWindows)
