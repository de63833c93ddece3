"""External stores that replace the built-in warehouse tables. Each requires its Spark package."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    sha2,
    to_json,
    unix_micros,
)
from pyspark.sql.types import StructType

from newsloom.functions.times import as_utc
from newsloom.operators.groups import last_per_key, anti_join
from newsloom.operators.parsing import published_since
from newsloom.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    ARTICLE,
    ENRICHED_ARTICLE,
    POSITION_COLUMNS,
    conform_to_schema,
    record,
)
from newsloom.settings import Storage
from newsloom.sources.commits import BatchMark, CommitConflict
from newsloom.sources.files import NO_SIDECAR_FILES, SharedFolder
from newsloom.sources.warehouse import with_partition_columns

logger = logging.getLogger(__name__)

_FILE_PROVIDERS = ("parquet", "orc")
_REWRITES_DIR = "/_rewrites/"
_PARTITIONS_PER_REWRITE = 1000


class CatalogTable:
    """A ``[catalog.]namespace.table`` table, possibly created and populated by another writer.

    Providers such as Iceberg have native delete and compaction commands. Plain file tables don't,
    so their partitions are rewritten and the catalog locations are updated one partition at a
    time. Each partition swap is atomic for readers, and the old files are not deleted. File tables
    are not transactional, so avoid concurrent appends during a rewrite.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, name: str, provider: str, storage: Storage):
        self._spark = spark
        self._name = name
        self._provider_if_new = provider
        self._storage = storage

    def includes(self, mark: BatchMark | None) -> bool:
        """Return False. The table doesn't track batch marks and relies on idempotent writes."""
        return False

    def delete_published_before(self, cutoff: datetime) -> None:
        if self._provider in _FILE_PROVIDERS:
            is_expired = ~published_since(cutoff)
            self._rewrite(
                self._rows().filter(is_expired), keep=~is_expired.eqNullSafe(True)
            )
        else:
            cutoff_sql = f"TIMESTAMP '{as_utc(cutoff).isoformat()}'"
            self._spark.sql(f"DELETE FROM {self._name} WHERE published < {cutoff_sql}")

    def compact(self, file_bytes: int) -> None:
        """Compact partitions with multiple files averaging less than half of ``file_bytes``."""
        if self._provider in _FILE_PROVIDERS:
            columns = self._partition_columns()
            files = self._rows().select(
                *columns, "_metadata.file_path", "_metadata.file_size"
            )
            is_fragmented = (count("*") > 1) & (2 * avg("file_size") < file_bytes)
            stats = (
                files.distinct()
                .groupBy(*columns)
                .agg(is_fragmented.alias("is_fragmented"))
            )
            self._rewrite(stats.filter("is_fragmented"), keep=lit(True))
        elif self._provider == "iceberg":
            catalog = self._spark.catalog.getTable(self._name).catalog
            self._spark.sql(
                f"CALL {catalog}.system.rewrite_data_files(table => '{self._name}',"
                f" options => map('target-file-size-bytes', '{file_bytes}'))"
            )
        else:
            logger.warning(
                "%s was not compacted; use its provider's own tools", self._name
            )

    def _create(self, partition_by: Sequence[str]) -> None:
        if namespace := self._name.rpartition(".")[0]:
            self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._name} ({self.schema.toDDL()})
            USING {self._provider_if_new}
            OPTIONS ('compression' = '{self._storage.compression}')
            {partition_clause}
            TBLPROPERTIES (
                'format-version' = '2',
                'write.parquet.compression-codec' = '{self._storage.compression}',
                'write.distribution-mode' = 'hash'
            )
            """)

    def _rows(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def _partition_columns(self) -> list[str]:
        columns = self._spark.catalog.listColumns(self._name)
        return [column.name for column in columns if column.isPartition]

    def _rewrite(self, affected_df: DataFrame, keep: Column) -> None:
        """Rewrite the partitions in ``affected_df``, retaining only rows that match ``keep``."""
        cols = self._partition_columns()
        value_array = array(*[col(name).cast("string") for name in cols]).cast(
            "array<string>"
        )
        hash_col = sha2(to_json(value_array), 256).alias("partition")
        partitions = (
            affected_df.select(hash_col, value_array).distinct().toLocalIterator()
        )
        for batch in map(dict, batched(partitions, _PARTITIONS_PER_REWRITE)):
            in_batch = hash_col.isin(list(batch))
            df = self._rows().filter(in_batch)
            count_before = df.count()
            target = self._new_folder()
            out_df = (
                df.filter(keep)
                .select("*", hash_col)
                .drop(*cols)
                .hint("rebalance", "partition")
            )
            self._write(out_df, target.path, "partition")
            if self._rows().filter(in_batch).count() != count_before:
                raise CommitConflict(f"{self._name} was changed by another job")
            for digest, values in batch.items():
                self._relocate(
                    target.subfolder(f"partition={digest}"), dict(zip(cols, values))
                )

    def _detail(self, name: str) -> str:
        metadata_rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}[name]

    @cached_property
    def _provider(self) -> str:
        return self._detail("Provider").lower()

    def _new_folder(self) -> SharedFolder:
        table_root = self._detail("Location").partition(_REWRITES_DIR)[0]
        return SharedFolder(
            self._spark, f"{table_root}{_REWRITES_DIR}{uuid.uuid4().hex}"
        )

    def _write(self, df: DataFrame, path: str, *partition_by: str) -> None:
        writer = df.write.format(self._provider).partitionBy(*partition_by)
        writer.options(compression=self._storage.compression, **NO_SIDECAR_FILES).save(
            path
        )

    def _relocate(self, path: str, partition: Mapping[str, str | None]) -> None:
        spec = ", ".join(
            f"`{name}` = {_to_sql_literal(value)}" for name, value in partition.items()
        )
        clause = f"PARTITION ({spec})" if spec else ""
        self._spark.sql(
            f"ALTER TABLE {self._name} {clause} SET LOCATION {_to_sql_literal(path)}"
        )


class CatalogAnalytics(CatalogTable):
    """Catalog-backed analytics table."""

    schema = ENRICHED_ARTICLE

    def create_if_absent(self) -> None:
        self._create(self._storage.partition_by)

    def read(self) -> DataFrame:
        df = self._rows()
        return conform_to_schema(
            df if "day" in df.columns else with_partition_columns(df), self.schema
        )

    def read_days(self, start: date = date.min, end: date = date.max) -> DataFrame:
        return self.read().filter(
            col("day").between(start.isoformat(), end.isoformat())
        )

    def append(self, df: DataFrame, mark: BatchMark | None = None) -> None:
        """Append rows, skipping any that a previous attempt of the batch wrote to the same days."""
        target_df = self._rows()
        df = with_partition_columns(df)
        if mark is not None:
            day = coalesce(col("day").cast("string"), lit(""))
            (days,) = df.agg(collect_set(day)).first()
            existing_df = target_df.filter(
                day.isin(days) & (col("batch_id") == mark.batch_id)
            )
            df = anti_join(df, existing_df, POSITION_COLUMNS)
        df = conform_to_schema(df, target_df.schema)
        df.hint("rebalance", *self._storage.partition_by).write.insertInto(self._name)


class CatalogHotTable(CatalogTable):
    """Catalog-backed hot table. If it lacks the arrival columns, upserts are last-write-wins."""

    schema = record(ARTICLE, ARRIVAL)

    def create_if_absent(self) -> None:
        self._create(())

    def read(self, *columns: str) -> DataFrame:
        return conform_to_schema(self._rows(), self.schema).select(
            *(columns or self.schema.names)
        )

    def read_key(self, article_id: str) -> DataFrame:
        return self.read().filter(col("id") == article_id)

    def upsert(self, df: DataFrame, mark: BatchMark | None = None) -> None:
        """Upsert rows by id. Plain file tables are fully rewritten, so they should be small."""
        target_schema = self._rows().schema
        combined_df = conform_to_schema(df, self.schema).withColumn("is_new", lit(True))
        combined_df = combined_df.unionByName(self.read(), allowMissingColumns=True)
        latest_df = last_per_key(combined_df, ["id"], ARRIVAL_ORDER)
        if self._provider in _FILE_PROVIDERS:
            target = self._new_folder()
            self._write(conform_to_schema(latest_df, target_schema), target.path)
            self._relocate(target.path, {})
        else:
            changes = conform_to_schema(
                latest_df.filter("is_new"), target_schema
            ).alias("changes")
            merge = changes.mergeInto(self._name, expr(f"{self._name}.id = changes.id"))
            merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()


class KeyedConnector:
    """Hot table backed by a last-write-wins store such as Cassandra."""

    def __init__(
        self, spark: SparkSession, data_source: str, options: Mapping[str, str]
    ):
        self._spark = spark
        self._data_source = data_source
        self._options = options

    def create_if_absent(self) -> None:
        """No-op: the keyspace and replication are managed by the store's administrator."""

    def includes(self, mark: BatchMark | None) -> bool:
        """Return False. The store doesn't track batch marks, but :meth:`upsert` is idempotent."""
        return False

    def read(self, *columns: str) -> DataFrame:
        df = self._spark.read.format(self._data_source).options(**self._options).load()
        return conform_to_schema(df, ARTICLE).select(*(columns or ARTICLE.names))

    def read_key(self, article_id: str) -> DataFrame:
        return self.read().filter(col("id") == article_id)

    def upsert(self, df: DataFrame, mark: BatchMark | None = None) -> None:
        """Write the latest row per id, timestamped by arrival so older rows can't overwrite it."""
        latest_df = last_per_key(
            df.select(*ARTICLE.names, *ARRIVAL_ORDER), ["id"], ARRIVAL_ORDER
        )
        out_df = latest_df.select(
            *ARTICLE.names, unix_micros("arrived_at").alias("write_time")
        )
        writer = out_df.write.format(self._data_source).option(
            "writetime", "write_time"
        )
        writer.options(**self._options).save(mode="append")

    def delete_published_before(self, cutoff: datetime) -> None:
        logger.warning(
            "the external hot store was not purged; give its rows a time to live"
        )


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
