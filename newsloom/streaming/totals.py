"""Streaming consumers that maintain running aggregates over the topic."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lag,
    length,
    lit,
    unix_micros,
)
from pyspark.sql.types import StructType

from newsloom.functions.payloads import decode_utf8
from newsloom.functions.times import timestamp_literal, period_number, utc_hour
from newsloom.operators.parsing import parse_with_published_time
from newsloom.schemas import LONG, STRING, TIMESTAMP, record
from newsloom.settings import Retention, Source
from newsloom.sources.commits import BatchMark
from newsloom.sources.keyed import KeyedTable
from newsloom.streaming.consumer import Consumer


class RunningTotals(Consumer):
    """A streaming aggregation that upserts updated groups into a table after each micro-batch.

    Spark keeps one state row per group and partially aggregates before the shuffle. There is no
    watermark, because partitions may lag arbitrarily and no message may be dropped. If the
    grouping key includes a time column, bucketing by it limits each batch to rewriting a few
    buckets.
    """

    output_mode = "update"
    groups: StructType
    totals: StructType
    bucket_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        super().__init__(spark, source, folder)
        schema = record(self.groups, self.totals, batch_id=LONG)
        self.table = KeyedTable(
            spark,
            f"{folder}/totals",
            schema,
            key=self.groups.names,
            version=["batch_id"],
            bucket_by=self.bucket_by,
        )

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        self.table.upsert_distinct(
            batch_df.withColumn("batch_id", lit(mark.batch_id)), mark
        )

    def read(self) -> DataFrame:
        return self.table.read(*self.groups.names, *self.totals.names)


class FeedTotals(RunningTotals):
    """Track total, hot and malformed message counts, payload bytes and last arrival per feed.

    Message age is measured against ``clock`` if given, otherwise against the time at which the
    micro-batch first started.
    """

    name = "feed_totals"
    groups = record(key=STRING)
    totals = record(
        total_articles=LONG,
        hot_count=LONG,
        malformed_count=LONG,
        payload_bytes=LONG,
        last_arrival=TIMESTAMP,
    )

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        clock: datetime | None = None,
        hot_days: int = Retention.hot_days,
    ):
        super().__init__(spark, source, folder)
        self._clock = clock
        self._hot_period = timedelta(days=hot_days)

    def transform(self, messages: DataFrame) -> DataFrame:
        now = timestamp_literal(self._clock) if self._clock else current_timestamp()
        age_micros = unix_micros(now) - unix_micros("published")
        return (
            parse_with_published_time(messages)
            .withColumn(
                "is_hot", age_micros <= self._hot_period // timedelta(microseconds=1)
            )
            .groupBy("key")
            .agg(
                count("*").alias("total_articles"),
                count_if("is_hot").alias("hot_count"),
                count_if(~col("well_formed")).alias("malformed_count"),
                F.sum(coalesce(length("raw_value"), lit(0))).alias("payload_bytes"),
                F.max("arrived_at").alias("last_arrival"),
            )
        )


class LateArrivals(RunningTotals):
    """Count messages that were hot, late, undated or future-dated on arrival, per arrival hour."""

    name = "late_arrivals"
    groups = record(hour_start=TIMESTAMP)
    totals = record(messages=LONG, hot=LONG, late=LONG, undated=LONG, future=LONG)

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        hot_days: int = Retention.hot_days,
    ):
        super().__init__(spark, source, folder)
        self._hot_period = timedelta(days=hot_days)

    def transform(self, messages: DataFrame) -> DataFrame:
        age_micros = unix_micros("arrived_at") - unix_micros("published")
        is_hot = age_micros <= self._hot_period // timedelta(microseconds=1)
        return (
            parse_with_published_time(messages)
            .groupBy(utc_hour(col("arrived_at")).alias("hour_start"))
            .agg(
                count("*").alias("messages"),
                count_if(is_hot).alias("hot"),
                count_if(~is_hot).alias("late"),
                count_if(age_micros.isNull()).alias("undated"),
                count_if(age_micros < 0).alias("future"),
            )
        )


class FeedActivity(RunningTotals):
    """Sessionize each feed's messages; inactivity longer than ``gap_minutes`` ends a session.

    The stream tracks the first and last arrival per feed in tumbling windows one gap long. A
    session cannot split within a window, so sessions are built from these aggregates instead of
    the raw messages. A late message only extends its window's arrival range, which may merge two
    sessions.
    """

    name = "feed_activity"
    groups = record(key=STRING, period=LONG)
    totals = record(first_arrival=TIMESTAMP, last_arrival=TIMESTAMP, messages=LONG)
    bucket_by = ("period",)

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, gap_minutes: int = 60
    ):
        super().__init__(spark, source, folder)
        self._gap_seconds = 60 * gap_minutes

    def transform(self, messages: DataFrame) -> DataFrame:
        period = period_number(col("arrived_at"), self._gap_seconds)
        return (
            messages.filter(col("key").isNotNull())
            .groupBy(decode_utf8(col("key")).alias("key"), period.alias("period"))
            .agg(
                F.min("arrived_at").alias("first_arrival"),
                F.max("arrived_at").alias("last_arrival"),
                count("*").alias("messages"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        feed_window = Window.partitionBy("key").orderBy("period")
        previous_arrival = lag("last_arrival").over(feed_window)
        gap_micros = unix_micros("first_arrival") - unix_micros(previous_arrival)
        return (
            super()
            .read()
            .withColumn("after_gap", gap_micros > self._gap_seconds * 1_000_000)
            .withColumn("run", count_if("after_gap").over(feed_window))
            .groupBy("key", "run")
            .agg(
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
                F.sum("messages").alias("messages"),
            )
            .drop("run")
        )
