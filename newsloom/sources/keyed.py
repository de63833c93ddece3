"""A bucketed table that stores the latest version, or latest N versions, of each key."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lag, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from newsloom.operators.groups import last_per_key, semi_join
from newsloom.schemas import INT, conform_to_schema, record
from newsloom.session import is_local_mode
from newsloom.sources.commits import BatchMark, CommitConflict
from newsloom.sources.table import Table, partition_of

_BUCKETS_RECORD = "_definitions/buckets"
_MAX_ATTEMPTS = 10


class KeyedTable:
    """A table hash-partitioned by key, whose files contain exactly the current rows.

    An upsert rewrites the affected buckets, retaining the ``keep`` highest ``version`` values per
    key and breaking ties by ``tiebreak``. Because each row stores its version, upserts are
    idempotent and order-independent. Reads are plain scans: when multiple versions are retained,
    each is stored with the rank computed at write time.

    ``bucket_by`` may be a subset of the key, to co-locate related rows. The number of ``buckets``
    is fixed on the first write and defaults to one per shuffle task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str],
        version: Sequence[str],
        tiebreak: Sequence[str] = (),
        keep: int = 1,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self.key = tuple(key)
        self.schema = schema
        self._version = tuple(version)
        self._order = (*version, *tiebreak)
        self._keep = keep
        self._bucket_by = tuple(bucket_by or key)
        self._wanted_buckets = buckets
        bloom_options = {
            f"parquet.bloom.filter.enabled#{self.key[0]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        storage_schema = record(
            record(schema, version_rank=INT) if keep > 1 else schema, bucket=INT
        )
        self.buckets = Table(
            spark,
            path,
            storage_schema,
            partition_by=["bucket"],
            sort_by=key,
            options=bloom_options,
        )

    def create_if_absent(self) -> None:
        self.buckets.create_if_absent()

    def includes(self, mark: BatchMark | None) -> bool:
        return self.buckets.includes(mark)

    def read(self, *columns: str) -> DataFrame:
        """Return the current rows, selecting ``columns`` (all by default)."""
        return self.buckets.read().select(*(columns or self.schema.names))

    def read_ranked(self) -> DataFrame:
        """Return the current rows with ``version_rank``, where 1 is a key's latest version."""
        if self._keep > 1 and self.buckets.folders() and self._layout.get("ranked"):
            # An earlier writer may have retained more versions, or a single unranked version.
            ranked_df = self.read(*self.schema.names, "version_rank").fillna(
                1, "version_rank"
            )
            return ranked_df.filter(col("version_rank") <= self._keep)
        return self._ranked(self.read(), self.key)

    def read_key(self, *values: object) -> DataFrame:
        """Return rows whose bucketing columns equal ``values``, scanning only that bucket."""
        key_values = dict(zip(self._bucket_by, map(lit, values), strict=True))
        df = self._buckets_of(
            self.buckets.spark.range(0, 1, 1, 1).withColumns(key_values)
        )
        for name, value in key_values.items():
            df = df.filter(col(name) == value)
        return df

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, scanning only their buckets."""
        return semi_join(self._buckets_of(keys_df), keys_df, self.key)

    def upsert(
        self,
        df: DataFrame,
        mark: BatchMark | None = None,
        deleting: Column | None = None,
    ) -> None:
        """Upsert rows. A row without version columns is treated as older than any that has them.

        Rows matching ``deleting`` are dropped from any existing buckets that are rewritten, so a
        subsequent :meth:`delete` doesn't have to rewrite those buckets again.
        """
        self.upsert_distinct(
            self._newest(conform_to_schema(df, self.schema)), mark, deleting
        )

    def upsert_distinct(
        self,
        df: DataFrame,
        mark: BatchMark | None = None,
        deleting: Column | None = None,
    ) -> None:
        """Upsert deduplicated rows (none supersedes another), such as aggregation output.

        Only the incoming rows are shuffled. They are staged by bucket and merged with the existing
        rows by the task that reads both folders. Input that already has a ``version_rank`` is not
        re-ranked before staging.
        """
        incoming = self.buckets.stage(self._clustered(self._as_stored(df)), as_is=True)
        affected = set(map(partition_of, incoming))

        def select_current_rows(combined_df: DataFrame) -> DataFrame:
            ranked_df = self._ranked(combined_df, ["bucket", *self.key])
            return (
                ranked_df
                if deleting is None
                else ranked_df.filter(~deleting.eqNullSafe(True))
            )

        def merge() -> None:
            staged = incoming
            if existing := [
                f for f in self.buckets.folders() if partition_of(f) in affected
            ]:
                sizes = self.buckets.sizes([*incoming, *existing])
                staged = self.buckets.stage_merged(sizes, change=select_current_rows)
            self.buckets.replace_partitions(existing, staged, mark)

        _retry_on_conflict(merge)

    def overwrite_distinct(self, df: DataFrame) -> None:
        """Overwrite the table with deduplicated rows (none supersedes another)."""
        self.buckets.overwrite(self._as_stored(conform_to_schema(df, self.schema)))

    def delete(self, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected buckets."""

        def rewrite() -> None:
            if affected := self.buckets.folders_matching(
                self.buckets.read().filter(condition)
            ):
                retained = self.buckets.read(affected).filter(
                    ~condition.eqNullSafe(True)
                )
                if self._keep > 1:
                    retained = retained.withColumn("version_rank", self._rank(self.key))
                self.buckets.replace_partitions(
                    affected, self.buckets.stage(retained, as_is=True)
                )

        _retry_on_conflict(rewrite)

    @cached_property
    def _layout(self) -> dict:
        """Layout metadata fixed on first write. Tables created without ranks are ranked on read."""
        spark = self.buckets.spark
        tasks = spark.sparkContext.defaultParallelism
        if not is_local_mode(spark):
            tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        defaults = {
            "buckets": self._wanted_buckets or tasks,
            "ranked": True,
            "shuffle_hash": True,
        }
        return self.buckets.root.publish_record(_BUCKETS_RECORD, defaults)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if self._keep > 1 and "version_rank" not in df.columns:
            df = self._ranked(conform_to_schema(df, self.schema), self.key)
        return self._bucketed(conform_to_schema(df, self.buckets.schema))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Assign buckets using Spark's shuffle hash, or xxhash64 for tables created with it."""
        hash_fn = F.hash if self._layout.get("shuffle_hash") else xxhash64
        bucket = pmod(hash_fn(*self._bucket_by), lit(self._layout["buckets"]))
        return df.withColumn("bucket", bucket.cast("int"))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket explicitly, because stateful streams ignore the rebalance hint.

        If either the bucket count or the shuffle partition count divides the other, each shuffle
        partition holds whole buckets or part of a single one. Spark can then skip the shuffle for
        rows that were just aggregated by the same columns.
        """
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_count, max_count = sorted([shuffle_partitions, self._layout["buckets"]])
        if self._layout.get("shuffle_hash") and max_count % min_count == 0:
            return df.repartition(*self._bucket_by)
        return df.repartition("bucket")

    def _buckets_of(self, keys_df: DataFrame) -> DataFrame:
        folders = self.buckets.folders() and self.buckets.folders_matching(
            self._bucketed(keys_df)
        )
        return self.buckets.read(folders).select(*self.schema.names)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest versions per key, dropping superseded rows before the shuffle."""
        if self._keep == 1:
            return last_per_key(df, self.key, self._order)
        # If a version can be overwritten, any number of rows may share it; deduplicate them first.
        if self._order != self._version:
            df = last_per_key(df, [*self.key, *self._version], self._order)
        return self._ranked(df, self.key)

    def _rank(self, key: Sequence[str]) -> Column:
        return dense_rank().over(
            Window.partitionBy(*key).orderBy(*map(desc, self._version))
        )

    def _ranked(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Rank and return the latest versions per key, deduplicated to one row per version."""
        latest_first = Window.partitionBy(*key).orderBy(*map(desc, self._order))
        rank = col("version_rank")
        return (
            df.withColumn("version_rank", self._rank(key))
            .filter(rank <= self._keep)
            .withColumn("_beaten", lag(rank, default=0).over(latest_first) == rank)
            .filter(~col("_beaten"))
            .drop("_beaten")
        )


def _retry_on_conflict(operation: Callable[[], None]) -> None:
    """Run ``operation``, retrying if a concurrent job has rewritten the same buckets."""
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(CommitConflict):
            return operation()
    operation()
