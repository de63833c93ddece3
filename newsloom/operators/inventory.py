"""Storage reports for the analytical table and operational metrics for ingestion."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    octet_length,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from newsloom.functions.labels import retention_tier
from newsloom.functions.times import utc_day
from newsloom.operators.groups import sketch_merge_group
from newsloom.operators.ordered import with_position_and_previous
from newsloom.operators.parsing import parse_with_published_time
from newsloom.scratch import materialize
from newsloom.settings import Retention

TRIGGER_INTERVAL_MS = 10_000

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The percentile rank error is at most 1/2000 of a feed's message count.
PERCENTILE_ACCURACY = 2000


def partition_sizes(articles: DataFrame) -> DataFrame:
    """Return row, article and batch counts and text bytes per ``day`` and ``category``."""
    text_bytes = octet_length(concat_ws("", "title", "description"))
    row_sizes = articles.select(
        "day", "category", "id", "batch_id", text_bytes.alias("text_bytes")
    )
    return row_sizes.groupBy("day", "category").agg(
        count("*").alias("stored_rows"),
        count_distinct("id").alias("articles"),
        count_distinct("batch_id").alias("batches"),
        F.sum("text_bytes").alias("text_bytes"),
    )


def with_tier(articles: DataFrame, as_of: datetime, retention: Retention) -> DataFrame:
    return articles.withColumn(
        "tier", retention_tier(col("published"), as_of, retention)
    )


def tier_sizes(tiered: DataFrame) -> DataFrame:
    """Roll up exact row and article counts and the publication time range by tier and category."""
    published_range = [
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
    ]
    per_article = tiered.groupBy("tier", "category", "id").agg(
        count("*").alias("stored_rows"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )
    return _rollup_by_tier(
        per_article,
        "category",
        [count_distinct("id").alias("articles"), *published_range],
    )


def estimated_distinct_counts(tiered: DataFrame) -> DataFrame:
    """Estimate distinct articles, URLs and authors per tier and day, per tier and in total.

    A single scan builds daily HyperLogLog sketches, which are merged for the totals.
    """
    metric_cols = {"articles": "id", "urls": "url", "authors": "author"}

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, SKETCH_BITS)

    daily = tiered.groupBy(
        "tier", utc_day(col("published")).alias("day"), sketch_merge_group()
    ).agg(
        count("*").alias("stored_rows"),
        *[build_sketch(column).alias(name) for name, column in metric_cols.items()],
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metric_cols
    ]
    return _rollup_by_tier(daily, "day", estimates)


def _rollup_by_tier(
    partial_aggs: DataFrame, dimension: str, measures: Sequence[Column]
) -> DataFrame:
    """Roll up by tier and ``dimension``. The grand total is separate so empty input has one too."""
    row_count = coalesce(F.sum("stored_rows"), lit(0)).alias("stored_rows")
    level = when(grouping(dimension) == 0, dimension).otherwise("tier").alias("level")
    grouped = partial_aggs.groupingSets(
        [["tier", dimension], ["tier"]], "tier", dimension
    )
    total = partial_aggs.agg(lit("total").alias("level"), row_count, *measures)
    rollup = grouped.agg(level, row_count, *measures).unionByName(
        total, allowMissingColumns=True
    )
    return rollup.select("level", "tier", dimension, *total.columns[1:])


def arrival_lag_percentiles(messages: DataFrame) -> DataFrame:
    """Return approximate percentiles of publication-to-arrival lag per feed, in seconds."""
    lag = (unix_micros("arrived_at") - unix_micros("published")) / 1e6
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    percentiles = percentile_approx(
        "lag", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        parse_with_published_time(messages)
        .select("key", lag.alias("lag"))
        .groupBy("key")
        .agg(
            count("lag").alias("messages"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("lag").alias("max_seconds"),
        )
        .filter(col("messages") > 0)
    )


def topic_partitions(messages: DataFrame) -> DataFrame:
    """Return volume, missing offsets and lag behind the latest arrival per topic partition."""
    partitions = materialize(
        messages.groupBy("msg_partition").agg(
            count("*").alias("messages"),
            F.sum(coalesce(length("value"), lit(0))).alias("payload_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    message_count = col("messages")
    arrival_micros = unix_micros("last_arrival")
    return partitions.withColumns(
        {
            "missing_offsets": col("last_offset")
            - col("first_offset")
            - (message_count - 1),
            "share": message_count / partitions.agg(F.sum(message_count)).scalar(),
            "seconds_behind": (
                partitions.agg(F.max(arrival_micros)).scalar() - arrival_micros
            )
            / 1e6,
        }
    )


def audit_batches(batch_log: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile logged counts against stored rows and assign each batch a ``status``."""
    logged = (
        batch_log.distinct()
        .groupBy("batch_id")
        .agg(
            count("*").alias("attempts"),
            F.max("total_articles").alias("logged_articles"),
        )
    )
    stored = history.groupBy("batch_id").agg(
        count("*").alias("stored_rows"),
        count_distinct("ingest_seq").alias("stored_messages"),
    )
    logged_count, row_count, message_count = map(
        col, ("logged_articles", "stored_rows", "stored_messages")
    )
    status = (
        when(logged_count.isNull(), "unlogged")
        .when((logged_count > 0) & (row_count == 0), "lost")
        .when(message_count != logged_count, "count_mismatch")
        .when(row_count > message_count, "replayed")
        .otherwise("ok")
    )
    return (
        logged.join(stored, "batch_id", "full")
        .fillna(0, ["attempts", "stored_rows", "stored_messages"])
        .withColumn("status", status)
    )


def daily_throughput(
    batch_log: DataFrame, slow_ms: float = TRIGGER_INTERVAL_MS
) -> DataFrame:
    """Summarise batch attempts per day: totals, exact p95 duration and articles per second."""
    duration = col("processing_time_ms")
    attempts = (
        batch_log.filter((duration >= 0) & (duration < float("inf")))
        .distinct()
        .withColumn("day", utc_day(col("last_processed")))
    )
    sum_cols = ("total_articles", "hot_count", "analytics_count")
    daily_stats = attempts.groupBy("day").agg(
        count("*").alias("attempts"),
        count_distinct("batch_id").alias("batches"),
        *[F.sum(name).alias(name) for name in sum_cols],
        count_if(duration > slow_ms).alias("slow_attempts"),
        try_divide(1000.0 * F.sum("total_articles"), F.sum(duration)).alias("rate"),
    )
    # Use the nearest-rank method; Spark's exact percentile would buffer a day's values in one task.
    order_by = ["processing_time_ms", "batch_id", "last_processed"]
    ranked = with_position_and_previous(
        attempts.select("day", *order_by), "day", order_by, carry="batch_id"
    )
    return (
        daily_stats.withColumn("position", expr("(95 * attempts + 99) div 100"))
        .join(ranked, ["day", "position"])
        .select(
            *daily_stats.drop("rate").columns,
            duration.alias("p95_ms"),
            col("rate").alias("articles_per_second"),
        )
    )
