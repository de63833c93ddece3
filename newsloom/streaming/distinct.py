"""Deduplicating consumers that require unbounded state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from newsloom.functions.identity import fingerprint
from newsloom.functions.labels import clean_tags, parse_tags
from newsloom.functions.times import period_start
from newsloom.operators.groups import top_per_key
from newsloom.operators.parsing import parse_messages
from newsloom.schemas import LONG, MESSAGE, POSITION_COLUMNS, STRING, TIMESTAMP, record
from newsloom.streaming.consumer import ROCKSDB_STATE_CONF, AppendingConsumer
from newsloom.streaming.totals import RunningTotals

# State eviction can wait for the next non-empty batch.
_DEFAULTS = ROCKSDB_STATE_CONF | {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

_NUM_SALTS = 256
_WINDOW_SLIDE_SECONDS = 6 * 3600


def pre_deduplicate_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partially deduplicate, keeping at least one row per key and at most a few hundred per hour.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. This step runs
    first and salts by message position to spread a hot key across all tasks. Its watermark uses
    processing time rather than event time, so no message is dropped as late.
    """
    salt = pmod(xxhash64(*POSITION_COLUMNS), lit(_NUM_SALTS))
    return (
        df.withColumns({"_salt": salt, "_batch_time": current_timestamp()})
        .withWatermark("_batch_time", "1 hour")
        .dropDuplicatesWithinWatermark([*keys, "_salt"])
        .drop("_salt", "_batch_time")
    )


class MessageDeduplicator(AppendingConsumer):
    """Deduplicates messages by key and value bytes, however far apart the duplicates arrive.

    The state store holds a digest of each message rather than its payload.
    """

    name = "drop_resends"
    sql_defaults = _DEFAULTS
    schema = MESSAGE

    def transform(self, messages_df: DataFrame) -> DataFrame:
        hashed_df = messages_df.withColumn(
            "digest", fingerprint(col("key"), col("value"))
        )
        return pre_deduplicate_with_salt(hashed_df, ["digest"]).dropDuplicates(
            ["digest"]
        )

    def read(self) -> DataFrame:
        return self.table.read().select("key", "value", *POSITION_COLUMNS)


class TagWindows(RunningTotals):
    """Counts distinct articles per tag in 24-hour windows that slide every six hours."""

    name = "tag_windows"
    sql_defaults = _DEFAULTS
    groups = record(window_start=TIMESTAMP, tag=STRING)
    totals = record(articles=LONG)
    bucket_by = ("window_start",)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        article_tags_df = (
            parse_messages(messages_df, ["id", "tags"])
            .filter(col("id").isNotNull())
            .withColumn("tag", explode(clean_tags(parse_tags(col("tags")))))
            .withColumn("step", period_start(col("arrived_at"), _WINDOW_SLIDE_SECONDS))
            .select("step", "tag", "id", *POSITION_COLUMNS)
        )
        window = F.window("step", "24 hours", f"{_WINDOW_SLIDE_SECONDS} seconds")
        return (
            pre_deduplicate_with_salt(article_tags_df, ["step", "tag", "id"])
            .select(window["start"].alias("window_start"), "tag", "id")
            .dropDuplicates()
            .groupBy("window_start", "tag")
            .agg(count("*").alias("articles"))
        )

    def read(self, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` tags per window, with their rank in ``position``."""
        order = [desc("articles"), "tag"]
        ranked_df = top_per_key(
            super().read(), ["window_start"], order, limit, "position"
        )
        return ranked_df.select("window_start", "position", "tag", "articles")
