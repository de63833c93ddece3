"""Serving operators for looking up articles by id and listing the most recent ones."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from newsloom.functions.times import timestamp_literal
from newsloom.operators.groups import salted_lookup, top_per_key
from newsloom.operators.ordered import with_position_and_previous, with_position
from newsloom.operators.versions import get_current_articles

RECENT_LIMIT = 10
CANDIDATE_HOT_DAYS = (1, 2, 3, 7, 14, 30, 90, 365)


def get_article(
    articles: DataFrame, article_id: str, category: str | None = None
) -> DataFrame:
    """Look up an article by id, optionally filtered by ``category``. Returns at most one row."""
    match = articles.filter(col("id") == article_id)
    return match if category is None else match.filter(col("category") == category)


def get_articles(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Look up a batch of articles, matching as :func:`get_article` does.

    Returns one row per ``request_id`` with a ``found`` flag and the article columns, which are
    null if there is no match.
    """
    joined = _join_matching_article(requests, articles, articles.columns)
    return joined.select(
        "request_id", col("answer").isNotNull().alias("found"), "answer.*"
    )


def tiered_lookup(requests: DataFrame, hot: DataFrame, history: DataFrame) -> DataFrame:
    """Serve requests from the hot table, falling back to the latest version in history."""
    columns = ("title", "url", "category", "published")
    history_only = get_current_articles(history, *columns).join(hot, "id", "left_anti")
    candidates = hot.select(
        "id", *columns, lit("hot").alias("served_from")
    ).unionByName(
        history_only.select("id", *columns, lit("analytics").alias("served_from"))
    )
    return (
        _join_matching_article(requests, candidates, ["served_from", *columns])
        .select("request_id", "article_id", "answer.*")
        .fillna("none", "served_from")
    )


def _join_matching_article(
    requests: DataFrame, articles: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``answer``, a struct of the article's columns, or null on an id or category mismatch."""
    lookup = articles.select(
        col("id").alias("article_id"), struct(*columns).alias("answer")
    )
    requested_category = col("category")
    category_matches = requested_category.isNull() | (
        requested_category == col("answer.category")
    )
    joined = salted_lookup(requests, lookup, "article_id", spread_by=["request_id"])
    return joined.withColumn("answer", when(category_matches, col("answer")))


def get_versions_as_of(
    requests: DataFrame, history: DataFrame, columns: Sequence[str] = ("title",)
) -> DataFrame:
    """Return the latest processed version of each requested article as of the request time.

    The as-of join unions versions and requests, orders them by time per article and forward-fills
    the version. This avoids the row explosion of joining every request to every version.
    """
    versions = history.dropna(subset=["id", "processing_timestamp"]).select(
        col("id").alias("article_id"),
        col("processing_timestamp").alias("moment"),
        "ingest_seq",
        struct("ingest_seq", "processing_timestamp", *columns).alias("version"),
    )
    lookups = requests.select(
        "article_id", col("requested_at").alias("moment"), "request_id"
    )
    events = versions.distinct().unionByName(lookups, allowMissingColumns=True)
    # Versions have a null request_id, so they sort before requests with the same timestamp.
    order = ["moment", "request_id", "ingest_seq"]
    return (
        with_position_and_previous(events, "article_id", order, carry="version")
        .filter(col("request_id").isNotNull())
        .select(
            "request_id",
            "article_id",
            col("moment").alias("requested_at"),
            "previous.*",
        )
    )


def compute_hit_rate_by_window(
    requests: DataFrame,
    history: DataFrame,
    clock: datetime,
    windows: Sequence[int] = CANDIDATE_HOT_DAYS,
) -> DataFrame:
    """Compute the hot table's size at ``clock`` and its hit rate for each ``hot_days`` window.

    A lookup is a hit if the version current at request time was published at most ``hot_days``
    before the request. ``hit_rate`` only counts lookups of articles that had already arrived
    and had a publication time.
    """
    publication_times = _drop_null_id_or_published(
        get_current_articles(history, "published")
    ).select("published")
    lookups = get_versions_as_of(requests, history, ["published"])
    events = lookups.dropna(subset="published").unionByName(
        publication_times, allowMissingColumns=True
    )
    is_lookup = col("request_id").isNotNull()
    age_micros = unix_micros(
        coalesce("requested_at", timestamp_literal(clock))
    ) - unix_micros("published")

    def build_window_metrics(days: int) -> Column:
        in_window = age_micros <= timedelta(days=days) // timedelta(microseconds=1)
        return struct(
            lit(days).alias("hot_days"),
            count_if(in_window & ~is_lookup).alias("articles"),
            count_if(in_window & is_lookup).alias("hits"),
            try_divide(count_if(in_window & is_lookup), count_if(is_lookup)).alias(
                "hit_rate"
            ),
        )

    return events.agg(array(*map(build_window_metrics, windows)).alias("all")).select(
        inline("all")
    )


def _newest_first_order() -> list[Column]:
    return [desc("published"), asc("id")]


def _drop_null_id_or_published(articles: DataFrame) -> DataFrame:
    return articles.filter(col("published").isNotNull() & col("id").isNotNull())


def get_most_recent(articles: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Return the ``limit`` newest articles with their ``position``; ties go to the smaller id."""
    newest = (
        _drop_null_id_or_published(articles)
        .orderBy(*_newest_first_order())
        .limit(limit)
    )
    ranked = top_per_key(newest, [], _newest_first_order(), limit, "position")
    return ranked.select("position", *articles.columns)


def get_most_recent_per_group(
    articles: DataFrame, group_columns: Sequence[str], limit: int = RECENT_LIMIT
) -> DataFrame:
    """Return the ``limit`` newest articles per group with their ``position`` in the group."""
    return top_per_key(
        _drop_null_id_or_published(articles),
        group_columns,
        _newest_first_order(),
        limit,
        "position",
    )


def rank_by_recency(articles: DataFrame) -> DataFrame:
    """Sort articles newest first and add ``position`` for pagination.

    Rows with a null id or publication time are dropped.
    """
    return with_position(_drop_null_id_or_published(articles), _newest_first_order())
