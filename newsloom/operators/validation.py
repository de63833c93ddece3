"""Validation rules for the article model and per-feed data quality reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, inline, when

from newsloom.functions.identity import matching_condition_names
from newsloom.functions.payloads import decode_utf8, field_types
from newsloom.functions.times import format_time, parse_foreign_time, parse_time
from newsloom.operators.parsing import assign_missing_ids, parse_messages
from newsloom.schemas import ARRIVAL, PAYLOAD_FIELDS, REQUIRED_FIELDS


def syntax_errors() -> Column:
    """Return ``['malformed']`` if a parsed message's payload is not a JSON object, else ``[]``."""
    return matching_condition_names({"malformed": ~col("well_formed")})


def model_errors() -> Column:
    """Return the article model rules that a parsed message violates.

    Empty strings do not count as missing.
    """
    published = col("published")
    rules = {f"missing:{name}": col(name).isNull() for name in REQUIRED_FIELDS}
    rules["bad:published"] = published.isNotNull() & parse_time(published).isNull()
    return when(col("well_formed"), matching_condition_names(rules)).otherwise(
        syntax_errors()
    )


def repair_messages(parsed: DataFrame) -> DataFrame:
    """Apply unambiguous fixes: derive missing ids and normalize email-style and epoch times."""
    published = col("published")
    normalized_published = coalesce(
        format_time(parse_foreign_time(published)), published
    )
    repaired = assign_missing_ids(parsed).withColumn("published", normalized_published)
    return repaired.withColumn("id", when(col("well_formed"), col("id")))


def to_quarantine_rows(parsed: DataFrame, errors: Column) -> DataFrame:
    """Build quarantine rows with ``errors``, preserving the raw bytes for repair and replay."""
    return parsed.select(
        *ARRIVAL.names,
        col("raw_key").alias("key"),
        col("raw_value").alias("value"),
        errors.alias("errors"),
    )


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return quarantine rows for the messages whose payload is not a single JSON object."""
    parsed = parse_messages(messages, ["id"])
    return to_quarantine_rows(parsed.filter(~col("well_formed")), syntax_errors())


def summarize_errors_by_feed(messages: DataFrame) -> DataFrame:
    """Report the message count, error rate and first and last arrival per feed and error."""
    error_set_counts = (
        parse_messages(messages, REQUIRED_FIELDS)
        .groupBy("key", model_errors().alias("errors"))
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    # Window partitions stay small: one row per distinct error set, regardless of feed volume.
    feed_total = F.sum("messages").over(Window.partitionBy("key"))
    return (
        error_set_counts.withColumn("feed_total", feed_total)
        .withColumn("error", explode("errors"))
        .groupBy("key", "error")
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum("messages") / F.max("feed_total")).alias("share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def profile_fields_by_feed(messages: DataFrame) -> DataFrame:
    """Profile the field names and JSON types per feed, including fields not in the schema."""
    return (
        messages.withColumn("key", decode_utf8(col("key")))
        .select("key", "arrived_at", inline(field_types(decode_utf8(col("value")))))
        .groupBy("key", "field", "json_type")
        .agg(
            col("field").isin(*PAYLOAD_FIELDS).alias("declared"),
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
        )
    )
