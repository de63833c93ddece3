"""Table maintenance: compaction, retention and the daily batch."""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime, time, timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from newsloom.functions.times import as_utc, timestamp_literal
from newsloom.operators.parsing import published_since
from newsloom.sources.commits import CommitConflict
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.stores import AnalyticsStore, HotStore
from newsloom.sources.table import Table, group_by_partition
from newsloom.sources.warehouse import Warehouse

FILE_BYTES = 128 * 2**20

# A compaction plans, rewrites and commits a range of partitions with about this many folders.
FOLDERS_PER_COMPACTION = 5000


class Compaction:
    """Merges the small files in ``folders`` (default: all) into files of about ``file_bytes``.

    Skips folders whose files average at least half that size, and partitions with only one folder
    of small files, so the cost scales with recently appended data. Concurrent appends are safe.
    """

    def __init__(
        self,
        table: Table,
        file_bytes: int = FILE_BYTES,
        folders: Iterable[str] | None = None,
    ):
        self._table = table
        candidates = _multi_folder_partitions(
            table.folders() if folders is None else folders
        )
        sizes = table.sizes(list(chain(*candidates)))
        undersized = [
            name
            for name, size in sizes.items()
            if 2 * size.bytes < size.files * file_bytes
        ]
        self.fragments = list(chain(*_multi_folder_partitions(undersized)))
        self._sizes = {name: sizes[name] for name in self.fragments}
        self._file_bytes = file_bytes

    def rewrite(self) -> list[str]:
        """Stage the merged files. They are not visible to readers until committed."""
        return self._table.stage_merged(self._sizes, self._file_bytes)

    def commit(self, merged: list[str]) -> None:
        """Atomically replace the fragments with the merged files; a no-op on a commit conflict."""
        with suppress(CommitConflict):
            self._table.log.commit(add=merged, remove=self.fragments)


def _multi_folder_partitions(folders: Iterable[str]) -> list[list[str]]:
    """Return the folders of each partition that has more than one, in partition order."""
    return [group for group in group_by_partition(folders) if len(group) > 1]


def _iter_partition_ranges(table: Table) -> Iterator[list[str]]:
    range_folders = []
    for folders in _multi_folder_partitions(table.folders()):
        range_folders += folders
        if len(range_folders) >= FOLDERS_PER_COMPACTION:
            yield range_folders
            range_folders = []
    yield range_folders


def compact(table: AnalyticsStore, file_bytes: int = FILE_BYTES) -> None:
    """Compact a table one partition range at a time; committed ranges survive an interruption."""
    if not isinstance(table, Table):
        return table.compact(file_bytes)
    for folders in _iter_partition_ranges(table):
        compaction = Compaction(table, file_bytes, folders)
        compaction.commit(compaction.rewrite())


def purge_analytics(table: AnalyticsStore, clock: datetime, days: int) -> None:
    """Delete rows published more than ``days`` before ``clock``, keeping undated rows.

    Fully expired partitions are dropped without a scan. Only the cutoff day is rewritten.
    """
    cutoff = as_utc(clock) - timedelta(days=days)
    if not isinstance(table, Table):
        return table.delete_published_before(cutoff)
    is_expired = ~published_since(cutoff)
    expired_folders = table.folders_of_days(last=cutoff.date() - timedelta(days=1))
    boundary_folders = table.folders_of_days(cutoff.date(), cutoff.date())
    boundary_rows = table.read(boundary_folders)
    if boundary_rows.filter(is_expired).isEmpty():
        table.log.commit(remove=expired_folders)
    else:
        table.replace(
            expired_folders + boundary_folders, boundary_rows.filter(~is_expired)
        )


def clean_hot_table(table: HotStore, clock: datetime, days: int) -> None:
    """Delete articles published more than ``days`` before ``clock``, keeping undated ones."""
    cutoff = as_utc(clock) - timedelta(days=days)
    if isinstance(table, KeyedTable):
        table.delete(~published_since(cutoff))
    else:
        table.delete_published_before(cutoff)


def previous_day(clock: datetime) -> tuple[datetime, datetime]:
    """Return the first and last microsecond of the UTC day before ``clock``."""
    midnight = datetime.combine(as_utc(clock).date(), time(), UTC)
    return midnight - timedelta(days=1), midnight - timedelta(microseconds=1)


def batch_table(
    warehouse: Warehouse, start: datetime, end: datetime, schema: StructType
) -> Table:
    """Return the batch output table named after the interval."""
    name = "--".join(f"{as_utc(bound):%Y%m%dT%H%M%S.%f}" for bound in (start, end))
    return warehouse.table(f"batches/{name}", schema)


def write_interval(
    articles: DataFrame, warehouse: Warehouse, start: datetime, end: datetime
) -> Table:
    """Write the articles published from ``start`` to ``end``, inclusive, to a separate table.

    The table is named after the interval, and rerunning the same interval overwrites it.
    """
    start, end = as_utc(start), as_utc(end)
    if start > end:
        raise ValueError(f"the interval starts at {start}, after its end at {end}")
    output = batch_table(warehouse, start, end, articles.schema)
    output.overwrite(
        articles.filter(
            col("published").between(timestamp_literal(start), timestamp_literal(end))
        )
    )
    return output


def run_batch(
    table: AnalyticsStore, warehouse: Warehouse, start: datetime, end: datetime
) -> Table:
    """Run :func:`write_interval` on a stored table, listing only the interval's day partitions."""
    articles = table.read_days(as_utc(start).date(), as_utc(end).date())
    return write_interval(articles, warehouse, start, end)


def run_daily_cycle(
    table: AnalyticsStore,
    warehouse: Warehouse,
    clock: datetime,
    file_bytes: int = FILE_BYTES,
) -> Table:
    """Compact the analytics table, then write and return the previous day's batch."""
    compact(table, file_bytes)
    return run_batch(table, warehouse, *previous_day(clock))
