"""Reconciliation operators that find missing or mismatched records between stores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from newsloom.functions.identity import differing_fields, fingerprint
from newsloom.functions.labels import empty_as_null, empty_tags
from newsloom.functions.times import timestamp_literal
from newsloom.operators.groups import first_per_key, salted_lookup
from newsloom.operators.parsing import published_since
from newsloom.operators.versions import get_current_articles
from newsloom.schemas import (
    ARRIVAL_ORDER,
    ARTICLE,
    CONTENT_FIELDS,
    POSITION_COLUMNS,
    REQUIRED_FIELDS,
    STRING_ARRAY,
)

_COMPARED_FIELDS = ("key", *CONTENT_FIELDS)


def get_expected_hot_rows(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the latest version per id among the rows published since ``cutoff``."""
    return get_current_articles(history.filter(published_since(cutoff)))


def find_store_differences(
    hot: DataFrame, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare the hot table with history for articles published since ``cutoff``.

    Returns one row per mismatched id, with a ``status`` of ``missing_in_hot``, ``only_in_hot``
    or ``differs``.
    """

    def with_comparison_struct(df: DataFrame, name: str) -> DataFrame:
        normalized = df.withColumn("tags", coalesce("tags", empty_tags()))
        return normalized.withColumn(name, struct(*_COMPARED_FIELDS))

    expected_rows = with_comparison_struct(
        get_expected_hot_rows(history, cutoff), "expected"
    )
    stored_rows = with_comparison_struct(
        hot.filter(published_since(cutoff)), "stored"
    ).select("id", "stored")
    expected = col("expected")
    stored = col("stored")
    status = (
        when(stored.isNull(), "missing_in_hot")
        .when(expected.isNull(), "only_in_hot")
        .otherwise("differs")
    )
    fields = when(
        status == "differs", differing_fields(expected, stored, _COMPARED_FIELDS)
    )
    return (
        expected_rows.join(stored_rows, "id", "full")
        .filter(~expected.eqNullSafe(stored))
        .select(
            "id",
            status.alias("status"),
            fields.otherwise(array().cast(STRING_ARRAY)).alias("differing_fields"),
            "ingest_seq",
        )
    )


def find_hot_repairs(hot: DataFrame, history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the expected articles whose hot row is missing or stale by processing timestamp.

    ``stored`` is a struct of the hot row to replace, or null if the row is missing.
    """
    stored_rows = hot.select("id", struct(*hot.columns).alias("stored"))
    expected_ts = col("processing_timestamp")
    stored_ts = col("stored.processing_timestamp")
    is_stale = expected_ts.isNotNull() & (
        stored_ts.isNull() | (stored_ts < expected_ts)
    )
    return (
        get_expected_hot_rows(history, cutoff)
        .join(stored_rows, "id", "left")
        .filter(col("stored").isNull() | is_stale)
    )


def with_content_digest(articles: DataFrame) -> DataFrame:
    """Add ``content``, a hash of title, description and url."""
    digest = fingerprint(col("title"), col("description"), col("url"))
    return articles.withColumn("content", digest)


def classify_updates(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each message by comparing it with the stored article of the same id.

    Messages must have a publication time, and both inputs must have a content digest.
    ``kind`` is the first match among ``no_id``, ``new``, ``stale`` (published before the stored
    article), ``unchanged`` (same title, description, url and publication time) and ``correction``.
    """
    incoming = messages.select(*POSITION_COLUMNS, "id", "published", "content")
    existing = stored.select("id", "published", "content").toDF(
        "id", "stored_published", "kept"
    )
    incoming_ts = col("published")
    stored_ts = col("stored_published")
    kind = (
        when(col("id").isNull(), "no_id")
        .when(col("kept").isNull(), "new")
        .when(incoming_ts < stored_ts, "stale")
        .when(
            (col("content") == col("kept")) & incoming_ts.eqNullSafe(stored_ts),
            "unchanged",
        )
        .otherwise("correction")
    )
    joined = salted_lookup(incoming, existing, "id", spread_by=POSITION_COLUMNS)
    return joined.select(
        *POSITION_COLUMNS, "id", incoming_ts, stored_ts, kind.alias("kind")
    )


def _version() -> Column:
    published = unix_micros("published").cast("string")
    return fingerprint(col("id"), published, col("title"), col("description"))


def deduplicate_versions(articles: DataFrame) -> DataFrame:
    """Keep the first arrival per (id, published, title, description), dropping null ids."""
    hashed = articles.filter(col("id").isNotNull()).withColumn("_version", _version())
    return first_per_key(hashed, ["_version"], ARRIVAL_ORDER).drop("_version")


def find_new_versions(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the article versions not yet stored. Only hashes of the stored rows are shuffled."""
    stored_hashes = stored.select(_version().alias("_seen")).distinct()
    return articles.join(stored_hashes, _version() == col("_seen"), "left_anti")


def classify_legacy(
    legacy: DataFrame, history: DataFrame, clock: datetime
) -> DataFrame:
    """Map legacy hot table rows to the current schema and add their migration ``outcome``.

    A row is ``invalid`` if a required field is null, ``known`` if its url is already in history,
    ``superseded`` if a valid row with the same url is newer (ties go to the smaller id), and
    otherwise ``migrated``. Empty urls never match.
    """
    articles = legacy.withColumns(
        {
            "key": col("source"),
            "description": coalesce("summary", "content"),
            "published": col("published_at"),
            "processing_timestamp": timestamp_literal(clock),
            "tags": coalesce("tags", empty_tags()),
            "address": empty_as_null(col("url")),
        }
    )
    latest_id = min_by("id", struct(-unix_micros("published"), "id")).alias("best_id")
    known_urls = history.select(
        col("url").alias("address"), lit(True).alias("known")
    ).distinct()
    url_lookup = (
        articles.dropna(subset=[*REQUIRED_FIELDS, "address"])
        .groupBy("address")
        .agg(latest_id)
        .join(known_urls, "address", "left")
    )
    outcome = (
        when(greatest(*[col(name).isNull() for name in REQUIRED_FIELDS]), "invalid")
        .when(col("known"), "known")
        .when(col("best_id") != col("id"), "superseded")
        .otherwise("migrated")
    )
    joined = salted_lookup(articles, url_lookup, "address", spread_by=["id"])
    return joined.select(*ARTICLE.names, outcome.alias("outcome"))
