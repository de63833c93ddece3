"""A file-based table with atomic commits."""

import heapq
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    lit,
    sha2,
    split,
    substring,
    when,
)
from pyspark.sql.types import StructType

from newsloom.operators.groups import anti_join
from newsloom.schemas import STRING, conform_to_schema, record
from newsloom.session import run_concurrently, session_defaults
from newsloom.sources.commits import BatchMark, CommitLog
from newsloom.sources.files import NO_SIDECAR_FILES, SharedFolder

# Partition values that are safe as folder names on any file system. Other values are hashed for
# the folder name and stored in the data files, so that no message can make a write fail.
_SAFE_PARTITION_VALUE_PATTERN = r"^[A-Za-z0-9 _/-]{1,64}\z"
_DIGEST_PREFIX = "~"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_WRITE_DEFAULTS = {
    # Unlike the default INT96, microsecond timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_PARTITIONED_WRITE_DEFAULTS = _WRITE_DEFAULTS | {
    # File count, not size, dominates the cost of a small batch, so keep the write parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Target on-disk bytes for a task that rewrites several partitions, small enough to sort in memory.
_BYTES_PER_TASK = 32 * 2**20


class FolderSize(NamedTuple):
    files: int
    bytes: int


def partition_of(folder: str) -> tuple[str | None, ...]:
    """Parse the partition values from a folder path."""
    values = (segment.partition("=")[2] for segment in folder.split("/")[2:])
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def group_by_partition(folders: Iterable[str]) -> list[list[str]]:
    """Group folders by partition, sorted by partition values."""
    partitions = defaultdict(list)
    for folder in folders:
        partitions[tuple(value or "" for value in partition_of(folder))].append(folder)
    return [group for _, group in sorted(partitions.items())]


class Table:
    """An optionally partitioned table with a declared schema, stored under ``path``.

    A *folder* holds the output of one write to one partition:
    ``section/write=id/column=value/...``. Files are never modified or deleted, so a DataFrame from
    :meth:`read` is a stable snapshot. Tables with the same ``path`` and a different ``section``
    share a commit log, so one commit can update several of them atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        compression: str = "zstd",
        options: Mapping[str, str] | None = None,
        section: str = "data",
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.root = SharedFolder(spark, path)
        self.log = CommitLog(self.root)
        self._sort_by = tuple(sort_by)
        self._format = file_format
        self._section = section
        self._text_partitions = [
            name for name in partition_by if schema[name].dataType == STRING
        ]
        self._options = {
            "compression": compression,
            **NO_SIDECAR_FILES,
            **(options or {}),
        }

    def create_if_absent(self) -> None:
        """Write the table definition, or validate that the existing table has the same layout."""
        layout = {"format": self._format, "partition_by": list(self.partition_by)}
        definition = {"layout": layout, "schema": self.schema.jsonValue()}
        existing = self.root.publish_record(
            f"_definitions/{self._section}", definition
        )["layout"]
        if existing != layout:
            raise ValueError(
                f"{self.root.path} was created as {existing}, not as {layout}"
            )

    def includes(self, mark: BatchMark | None) -> bool:
        """Return whether the given micro-batch has been committed to the table."""
        return self.log.snapshot().includes(mark)

    def folders(self) -> list[str]:
        return self.log.snapshot().section(self._section)

    def folders_of_days(
        self, first: date = date.min, last: date = date.max
    ) -> list[str]:
        """Return the folders whose ``day`` partition is in the inclusive date range."""
        day_index = self.partition_by.index("day")
        folder_days = (
            (folder, partition_of(folder)[day_index]) for folder in self.folders()
        )
        return [
            folder
            for folder, day in folder_days
            if day and first <= _parse_day(day) <= last
        ]

    def folders_matching(self, df: DataFrame) -> list[str]:
        """Return the folders that match any row on the partition columns present in ``df``."""
        folders = self.folders()
        columns = {
            i: name for i, name in enumerate(self.partition_by) if name in df.columns
        }
        if not folders or not columns:
            return folders
        partitions_df = df.select(
            *[self._label(name).cast("string") for name in columns.values()]
        )
        # Collects only one row per partition, no more than a listing of the table's folders.
        target_partitions = set(map(tuple, partitions_df.distinct().collect()))
        return [
            folder
            for folder in folders
            if tuple(partition_of(folder)[i] for i in columns) in target_partitions
        ]

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given folders."""
        scan_groups: dict[tuple[str, ...], list[str]] = {}
        for folder in self.folders() if folders is None else folders:
            spec = zip(self.partition_by, partition_of(folder), strict=True)
            hashed_cols = tuple(
                name for name, value in spec if value and value[0] == _DIGEST_PREFIX
            )
            scan_groups.setdefault(hashed_cols, []).append(folder)
        if not scan_groups:
            return conform_to_schema(
                self.spark.range(1).drop("id").filter(lit(False)), self.schema
            )
        scans = [
            self._scan(group, hashed_cols) for hashed_cols, group in scan_groups.items()
        ]
        return reduce(DataFrame.unionByName, scans)

    def read_days(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read an inclusive date range, pruning all other partitions."""
        return self.read(self.folders_of_days(first, last))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the table yet.

        If ``df`` has a ``day`` column, only the matching day partitions are scanned.
        """
        has_day = "day" in df.columns
        folders = self.folders_matching(df.select("day")) if has_day else self.folders()
        return anti_join(df, self.read(folders), keys) if folders else df

    def append(self, df: DataFrame, mark: BatchMark | None = None) -> None:
        """Append rows. With a ``mark``, the append is idempotent per micro-batch."""
        self.log.commit(add=self.stage(df), mark=mark)

    def replace(self, folders: Iterable[str], df: DataFrame) -> None:
        """Replace the given folders with ``df``, preserving concurrent appends."""
        self.log.commit(add=self.stage(df), remove=folders)

    def replace_partitions(
        self,
        folders: Iterable[str],
        staged: Iterable[str],
        mark: BatchMark | None = None,
    ) -> None:
        """Replace folders with staged ones, unless another job has written to their partitions."""
        self.log.commit(add=staged, remove=folders, mark=mark, whole_partitions=True)

    def overwrite(self, df: DataFrame) -> None:
        self.replace(self.folders(), df)

    def stage(self, df: DataFrame, as_is: bool = False) -> list[str]:
        """Write ``df`` to new folders, which are invisible to readers until committed.

        Unless ``as_is`` is set, rows are clustered by partition to reduce the file count. This uses
        a rebalance hint, so Spark can split a skewed partition across several tasks. Columns
        missing from ``df`` are not written and read back as null.
        """
        input_cols = set(df.columns)
        df = conform_to_schema(
            df, StructType([field for field in self.schema if field.name in input_cols])
        )
        for name in self._text_partitions:
            value, encoded = col(name), self._label(name)
            df = df.withColumns(
                {f"_{name}": when(encoded != value, value), name: encoded}
            )
        if self.partition_by and not as_is:
            df = df.hint("rebalance", *self.partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self._sort_by)

        target = f"{self._section}/write={uuid.uuid4().hex}"
        writer = df.write.format(self._format).options(**self._options)
        defaults = _PARTITIONED_WRITE_DEFAULTS if self.partition_by else _WRITE_DEFAULTS
        with session_defaults(df.sparkSession, defaults):
            writer.partitionBy(*self.partition_by).save(f"{self.root.path}/{target}")
        return self.root.matching(target + "/*=*" * len(self.partition_by))

    def stage_merged(
        self,
        sizes: Mapping[str, FolderSize],
        file_bytes: float = math.inf,
        change: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[str]:
        """Compact the folders in ``sizes`` into one staged folder per partition.

        The input is already partitioned on disk, so each task reads whole partitions without a
        shuffle. A partition is split across tasks only if it fills several files of ``file_bytes``.
        ``change`` receives a DataFrame of whole partitions and returns the rows to write.
        """
        committed = set(self.folders())

        def read_group(folders: list[str], num_tasks: int) -> DataFrame:
            existing = [name for name in folders if name in committed]
            staged = [name for name in folders if name not in committed]
            scans = [self.read(names) for names in (staged, existing) if names]
            return change(_tree_union(scans).coalesce(num_tasks))

        groups = _balance_partitions(
            sizes, file_bytes, self.spark.sparkContext.defaultParallelism
        )
        dfs = run_concurrently(
            self.spark, [partial(read_group, *group) for group in groups]
        )
        if not dfs:
            return []
        # Spark would run a union of only single-partition inputs as one task.
        empty_df = conform_to_schema(self.spark.range(0).drop("id"), dfs[0].schema)
        return self.stage(_tree_union([empty_df, *dfs]), as_is=True)

    def sizes(self, folders: Sequence[str]) -> dict[str, FolderSize]:
        """Return file count and size per folder. Executors list the files without opening them."""
        if not folders:
            return {}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        depth = 2 + len(self.partition_by)
        folder = array_join(F.slice(split("path", "/"), -depth - 1, depth), "/")
        totals_df = (
            self._load(reader, folders).groupBy(folder).agg(count("*"), F.sum("length"))
        )
        return {
            name: FolderSize(num_files, size)
            for name, num_files, size in totals_df.collect()
        }

    def _label(self, name: str) -> Column:
        value = col(name)
        if name not in self._text_partitions:
            return value
        is_safe = value.rlike(_SAFE_PARTITION_VALUE_PATTERN) & ~value.startswith("__")
        digest = concat(lit(_DIGEST_PREFIX), substring(sha2(value, 256), 1, 16))
        return when(is_safe, value).otherwise(digest)

    def _scan(self, folders: Sequence[str], hashed_cols: Sequence[str]) -> DataFrame:
        raw_value_fields = {f"_{name}": STRING for name in hashed_cols}
        reader = (
            self.spark.read.format(self._format)
            .schema(record(self.schema, write=STRING, **raw_value_fields))
            .option("basePath", f"{self.root.path}/{self._section}")
        )
        df = self._load(reader, folders)
        for name in hashed_cols:
            df = df.withColumn(name, col(f"_{name}"))
        return conform_to_schema(df, self.schema)

    def _load(self, reader: DataFrameReader, folders: Sequence[str]) -> DataFrame:
        # By default Spark would launch one listing task per folder.
        num_tasks = self.spark.sparkContext.defaultParallelism
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        with session_defaults(self.spark, listing_conf):
            return reader.load([f"{self.root.path}/{folder}" for folder in folders])


def _balance_partitions(
    sizes: Mapping[str, FolderSize], file_bytes: float, num_cores: int
) -> list[tuple[list[str], int]]:
    """Bin-pack whole partitions evenly by size and return ``(folders, num_tasks)`` per group."""
    large, small = [], []
    for folders in group_by_partition(sizes):
        size = sum(sizes[name].bytes for name in folders)
        if (num_files := round(size / file_bytes)) > 1:
            large.append((folders, num_files))
        else:
            small.append((size, folders))
    num_tasks = max(
        num_cores, math.ceil(sum(size for size, _ in small) / _BYTES_PER_TASK)
    )
    bins = [(0, task_id, []) for task_id in range(num_tasks)]
    for size, folders in sorted(small, reverse=True):
        bin_size, task_id, assigned = bins[0]
        heapq.heapreplace(bins, (bin_size + size, task_id, assigned + folders))
    return large + [
        (assigned, 1) for _, _, assigned in sorted(bins, reverse=True) if assigned
    ]


def _tree_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since Spark reanalyses all inputs on every union."""
    mid = len(dfs) // 2
    return _tree_union(dfs[:mid]).union(_tree_union(dfs[mid:])) if mid else dfs[0]


def _parse_day(value: str) -> date:
    """Parse a ``day`` partition value, clamping Spark dates that are outside Python's range."""
    try:
        return date.fromisoformat(value)
    except ValueError:
        return date.max if value.startswith("+") else date.min
