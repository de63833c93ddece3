"""Parse messages into articles and serialize articles back into messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from newsloom.functions.identity import deterministic_uuid
from newsloom.functions.labels import empty_as_null, empty_tags, parse_tags
from newsloom.functions.payloads import decode_utf8, parse_json
from newsloom.functions.times import as_utc, format_time, timestamp_literal, parse_time
from newsloom.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS, STRING, record


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Decode each message's ``key`` and parse its ``value`` into ``fields`` and ``well_formed``.

    Fields remain strings and are all null unless the payload is a single JSON object. The original
    bytes are kept as ``raw_key`` and ``raw_value``. Requesting fewer fields makes parsing cheaper.
    """
    payload = parse_json(
        decode_utf8(col("value")), record(**dict.fromkeys(fields, STRING))
    )
    # Exploding a one-element array prevents downstream filters from re-parsing the JSON.
    return messages.select("*", explode(array(payload)).alias("payload")).select(
        *messages.drop("key", "value").columns,
        decode_utf8(col("key")).alias("key"),
        "payload.*",
        col("payload").isNotNull().alias("well_formed"),
        col("key").alias("raw_key"),
        col("value").alias("raw_value"),
    )


def parse_with_published_time(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse ``fields`` as strings and ``published`` as a timestamp, or null if it is invalid."""
    parsed = parse_messages(messages, [*fields, "published"])
    return parsed.withColumn("published", parse_time(col("published")))


def cast_article_fields(parsed: DataFrame, processing_time: datetime) -> DataFrame:
    """Parse the timestamp and tag fields, and set ``processing_timestamp`` to ``processing_time``.

    The feed's original value is kept as ``source_processing_timestamp``.
    """
    return parsed.withColumns(
        {
            "published": parse_time(col("published")),
            "tags": parse_tags(col("tags")),
            "source_processing_timestamp": parse_time(col("processing_timestamp")),
            "processing_timestamp": timestamp_literal(processing_time),
        }
    )


def published_since(cutoff: datetime) -> Column:
    """Return the hot-tier predicate: published at or after ``cutoff``, with no upper bound."""
    return col("published") >= timestamp_literal(cutoff)


def sorts_after_cutoff(published_text: Column, cutoff: datetime) -> Column:
    """Return the hot-tier predicate as a string comparison, for tables with unparsed ``published``.

    It matches :func:`published_since` only for ISO timestamps in UTC.
    """
    return published_text >= as_utc(cutoff).replace(tzinfo=None).isoformat()


def find_hot_rule_mismatches(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the messages for which the string and timestamp hot-tier predicates disagree."""
    published_text = col("published_text")
    false_lit = lit(False)
    return (
        parse_messages(messages, ["id", "published"])
        .select(
            *POSITION_COLUMNS, "key", "id", col("published").alias("published_text")
        )
        .withColumn("published", parse_time(published_text))
        .withColumn(
            "hot_as_text",
            coalesce(sorts_after_cutoff(published_text, cutoff), false_lit),
        )
        .withColumn("hot_as_time", coalesce(published_since(cutoff), false_lit))
        .filter(col("hot_as_text") != col("hot_as_time"))
    )


def assign_missing_ids(parsed: DataFrame) -> DataFrame:
    """Fill null and empty ids with deterministic UUIDs, and add ``given_id`` and ``assigned``.

    Generated ids are stable across replays. They are derived from the URL and published string,
    or from the partition and offset if the message has no URL.
    """
    partition, offset = (col(name).cast("string") for name in POSITION_COLUMNS)
    generated_id = when(
        col("url") != "", deterministic_uuid(lit("url"), col("url"), col("published"))
    ).otherwise(deterministic_uuid(lit("position"), partition, offset))
    source_id = empty_as_null(col("id"))
    return parsed.withColumns(
        {
            "given_id": col("id"),
            "assigned": source_id.isNull(),
            "id": coalesce(source_id, generated_id),
        }
    )


def serialize_articles(articles: DataFrame) -> DataFrame:
    """Serialize typed articles to the ingestion format: a UTF-8 ``key`` and a JSON ``value``."""
    formatted_cols = {
        "published": format_time(col("published")),
        "processing_timestamp": format_time(col("processing_timestamp")),
        "tags": coalesce("tags", empty_tags()),
    }
    return articles.withColumns(formatted_cols).select(
        col("key").cast("binary"),
        to_json(struct(*PAYLOAD_FIELDS)).cast("binary").alias("value"),
    )
