"""Queries that parse, validate and serialize messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from newsloom.functions.payloads import decode_utf8, malformed_reason
from newsloom.jobs import ingest, publishing
from newsloom.operators import inventory, parsing, validation
from newsloom.plans.common import (
    CLOCK,
    HOT_CUTOFF,
    create_scratch_warehouse,
    read_topic_dump,
)
from newsloom.schemas import (
    ARTICLE,
    MESSAGE,
    POSITION_COLUMNS,
    REQUIRED_FIELDS,
    WIRE_ARTICLE,
)
from newsloom.sources.datasets import read_dataset
from newsloom.sources.topic import read_messages


def parse_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition, offset, decoded key and ten string payload fields."""
    parsed = parsing.parse_messages(read_topic_dump(spark, data_dir))
    return parsed.select(*POSITION_COLUMNS, *WIRE_ARTICLE.names)


def typed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message to an article with parsed timestamps, a tag array and an ingest time."""
    parsed = parsing.parse_messages(read_topic_dump(spark, data_dir))
    typed = parsing.cast_article_fields(parsed, CLOCK)
    return typed.select(
        *POSITION_COLUMNS, *ARTICLE.names, "source_processing_timestamp"
    )


def hot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages published in the last seven days, plus any future-dated ones."""
    fields = ("id", "title", "category")
    parsed = parsing.parse_with_published_time(
        read_topic_dump(spark, data_dir), *fields
    )
    hot = parsed.filter(parsing.published_since(HOT_CUTOFF))
    return hot.select(*POSITION_COLUMNS, "key", *fields, "published")


def hot_filter_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untyped messages whose ``published`` string sorts at or after the seven-day cutoff."""
    is_hot = parsing.sorts_after_cutoff(col("published"), HOT_CUTOFF)
    return parse_wire(spark, data_dir).filter(is_hot)


def hot_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages routed differently by string and timestamp comparisons of ``published``."""
    return parsing.find_hot_rule_mismatches(
        read_topic_dump(spark, data_dir), HOT_CUTOFF
    )


def assign_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed messages, assigning a deterministic UUID where the id is missing."""
    messages = read_topic_dump(spark, data_dir)
    parsed = parsing.parse_messages(messages, ["id", "url", "published"]).filter(
        "well_formed"
    )
    with_ids = parsing.assign_missing_ids(parsed)
    return with_ids.select(
        *POSITION_COLUMNS, "given_id", "url", "published", "assigned", "id"
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that can't be parsed, and return them with the failure reason."""
    quarantine = create_scratch_warehouse(spark).quarantine()
    ingest.quarantine_malformed(read_topic_dump(spark, data_dir), quarantine)
    reason = malformed_reason(col("value")).alias("reason")
    return quarantine.read().select(*MESSAGE.names, reason)


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its article model validation errors, without writing any data."""
    parsed = parsing.parse_messages(read_topic_dump(spark, data_dir), REQUIRED_FIELDS)
    validated = parsed.select(
        *POSITION_COLUMNS, "key", "id", validation.model_errors().alias("errors")
    )
    return validated.withColumn("valid", size("errors") == 0)


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count article model validation errors by feed and rule."""
    return validation.summarize_errors_by_feed(read_topic_dump(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and JSON types per feed, including undeclared fields."""
    return validation.profile_fields_by_feed(read_topic_dump(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publication-to-arrival lag percentiles per feed."""
    return inventory.arrival_lag_percentiles(read_topic_dump(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, offset gaps and idle time for each topic partition."""
    return inventory.topic_partitions(read_dataset(spark, data_dir, "raw_news"))


def wire_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hot table as JSON messages, and read them back with the ingest parser."""
    output_dir = create_scratch_warehouse(spark).path("messages")
    publishing.export_messages(
        read_dataset(spark, data_dir, "hot_articles"), output_dir, CLOCK
    )
    fields = ["id", "published", "processing_timestamp"]
    return parsing.parse_messages(read_messages(spark, output_dir), fields).select(
        "id",
        "key",
        col("published").alias("published_text"),
        col("processing_timestamp").alias("processing_text"),
        decode_utf8(col("raw_value")).alias("value"),
    )
