"""Consumers that track article versions and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, max_by, struct
from pyspark.sql.types import DataType

from newsloom.operators.groups import last_per_key
from newsloom.operators.parsing import parse_with_published_time
from newsloom.operators.reconciliation import classify_updates, with_content_digest
from newsloom.operators.serving import RECENT_LIMIT, get_most_recent
from newsloom.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    BINARY,
    DATE,
    INT,
    LONG,
    POSITION_COLUMNS,
    MESSAGE_POSITION,
    STRING,
    TIMESTAMP,
    record,
)
from newsloom.scratch import cached
from newsloom.settings import Source
from newsloom.sources.commits import BatchMark
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.table import Table
from newsloom.sources.warehouse import MAX_VERSIONS, with_partition_columns
from newsloom.streaming.consumer import ROCKSDB_STATE_CONF, AppendingConsumer, Consumer


def _open_table_keyed_by_id(
    spark: SparkSession, path: str, keep: int = 1, **columns: DataType
) -> KeyedTable:
    schema = record(ARRIVAL, id=STRING, **columns)
    return KeyedTable(spark, path, schema, key=["id"], version=ARRIVAL_ORDER, keep=keep)


def _extract_articles(messages_df: DataFrame, *fields: str) -> DataFrame:
    parsed_df = parse_with_published_time(messages_df, "id", *fields).filter(
        col("id").isNotNull()
    )
    return parsed_df.select(*ARRIVAL.names, "id", *fields, "published")


class LatestVersionsConsumer(Consumer):
    """Retains the latest ``max_versions`` messages per id, regardless of age."""

    name = "keep_versions"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        max_versions: int = MAX_VERSIONS,
    ):
        super().__init__(spark, source, folder)
        self._content = {"title": STRING, "description": STRING, "published": TIMESTAMP}
        self.table = _open_table_keyed_by_id(
            spark, f"{folder}/versions", max_versions, **self._content
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return _extract_articles(messages_df, "title", "description")

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        self.table.upsert(batch_df, mark)

    def read(self) -> DataFrame:
        return self.table.read_ranked().select(
            "id", "version_rank", *ARRIVAL.names, *self._content
        )


class PartitionCounts(Consumer):
    """Incrementally counts current articles per day and category, accounting for corrections.

    Each batch looks up the previous partition of its ids, reading only the matching buckets, then
    decrements the old partition and increments the new one. Only changed counts are written.
    """

    name = "partition_counts"

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        super().__init__(spark, source, folder)
        partition_fields = {"day": DATE, "category": STRING}
        self.places = _open_table_keyed_by_id(
            spark, f"{folder}/places", **partition_fields
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            record(**partition_fields, articles=LONG, batch_id=LONG),
            key=list(partition_fields),
            version=["batch_id"],
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return with_partition_columns(_extract_articles(messages_df, "category")).drop(
            "published"
        )

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        # Commit counts first, so a replay never computes them from an already updated self.places.
        with cached(batch_df):
            if not self.counts.includes(mark):
                self._update_counts(batch_df, mark)
            self.places.upsert(batch_df, mark)

    def _update_counts(self, batch_df: DataFrame, mark: BatchMark) -> None:
        partition = struct("day", "category")
        order = struct(*ARRIVAL_ORDER)
        previous_df = self.places.lookup(batch_df).withColumn("stood", partition)
        deltas = array(
            struct(col("old").alias("place"), lit(-1).alias("step")),
            struct(col("new").alias("place"), lit(1).alias("step")),
        )
        deltas_df = (
            batch_df.unionByName(previous_df, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max("stood").alias("old"), max_by(partition, order).alias("new"))
            .select(inline(deltas))
            .filter(col("place").isNotNull())
            .select("place.*", "step")
        )
        changed_df = (
            deltas_df.unionByName(self.counts.read(), allowMissingColumns=True)
            .groupBy("day", "category")
            .agg(
                F.sum(coalesce("step", "articles")).alias("articles"),
                F.sum("step").alias("by"),
            )
            .filter(col("by") != 0)
        )
        self.counts.upsert_distinct(
            changed_df.withColumn("batch_id", lit(mark.batch_id)), mark
        )

    def read(self) -> DataFrame:
        return self.counts.read("day", "category", "articles").filter(
            col("articles") > 0
        )


class RecentArticlesConsumer(AppendingConsumer):
    """Maintains a top-N list of the most recent articles.

    Spark's state store holds the latest message per id, so each batch contains the current rows
    for its ids without a table lookup. The new list is normally ranked from the batch and the
    previous list. The full history is re-ranked only when a correction backdates a listed article.
    """

    name = "recent_articles"
    output_mode = "update"
    sql_defaults = ROCKSDB_STATE_CONF
    _article = record(id=STRING, title=STRING, url=STRING, published=TIMESTAMP)
    schema = record(_article, ARRIVAL)

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        limit: int = RECENT_LIMIT,
    ):
        super().__init__(spark, source, folder)
        self._limit = limit
        self.list = Table(
            spark, f"{folder}/list", record(record(position=INT), self._article)
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return last_per_key(
            _extract_articles(messages_df, "title", "url"), ["id"], ARRIVAL_ORDER
        )

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        with cached(batch_df):
            super().store(batch_df, mark)
            listed_df = self.list.read()
            if _has_backdated_articles(listed_df, batch_df):
                candidates_df = self.table.read()
            else:
                candidates_df = batch_df.unionByName(
                    listed_df, allowMissingColumns=True
                )
            latest_df = last_per_key(candidates_df, ["id"], ARRIVAL_ORDER)
            self.list.overwrite(
                get_most_recent(latest_df.select(*self._article.names), self._limit)
            )

    def read(self) -> DataFrame:
        return self.list.read()


def _has_backdated_articles(listed_df: DataFrame, updates_df: DataFrame) -> bool:
    previous_df = listed_df.select("id", col("published").alias("listed_at"))
    is_same_or_later = (col("published") >= col("listed_at")).eqNullSafe(True)
    return not updates_df.join(previous_df, "id").filter(~is_same_or_later).isEmpty()


class UpdateClassifier(AppendingConsumer):
    """Classifies each message as new, unchanged, a correction or stale against a fixed snapshot.

    The snapshot is hashed once into a keyed table, and each batch reads only the matching buckets.
    """

    name = "classify_updates"
    schema = record(
        MESSAGE_POSITION,
        id=STRING,
        published=TIMESTAMP,
        stored_published=TIMESTAMP,
        kind=STRING,
    )

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, snapshot_df: DataFrame
    ):
        super().__init__(spark, source, folder)
        digest_schema = record(id=STRING, published=TIMESTAMP, content=BINARY)
        self.digests = KeyedTable(
            spark, f"{folder}/digests", digest_schema, key=["id"], version=[]
        )
        self.digests.overwrite_distinct(with_content_digest(snapshot_df))

    def transform(self, messages_df: DataFrame) -> DataFrame:
        parsed_df = parse_with_published_time(
            messages_df, "id", "title", "description", "url"
        )
        return with_content_digest(parsed_df).select(
            *POSITION_COLUMNS, "id", "published", "content"
        )

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        with cached(batch_df):
            super().store(
                classify_updates(batch_df, self.digests.lookup(batch_df)), mark
            )
