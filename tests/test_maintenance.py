"""Test the effects and fault tolerance of compaction, retention, the daily batch and tiering."""

import pytest

from newsloom.jobs import maintenance, tiering
from newsloom.jobs.ingest import import_history
from newsloom.jobs.publishing import refresh_recent_view
from newsloom.settings import Retention
from newsloom.sources.tiers import TierStore
from tests.support import REFERENCE_TIME, MICROSECOND, days_ago, history, stored, values


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table with yesterday's partition split across two folders and today's in one."""
    table = warehouse.analytics()
    table.append(history(spark, stored(1, "a", days_ago(1)), stored(2, "b")))
    table.append(
        history(
            spark,
            stored(1, "a", days_ago(1)),
            stored(3, "c", REFERENCE_TIME - MICROSECOND),
        )
    )
    return table


def test_compaction_commits_per_date_range_and_uses_target_file_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "FOLDERS_PER_COMPACTION", 2)
    table = warehouse.analytics()
    for batch_id in range(6):
        rows = [stored(batch_id * 100 + n, "a", days_ago(n % 2)) for n in range(40)]
        table.append(history(spark, *rows))
    initial_version = table.log.snapshot().version
    sizes = table.sizes(table.folders()).values()
    maintenance.compact(table, file_bytes=sum(size.bytes for size in sizes) // 4)
    assert table.log.snapshot().version == initial_version + 2
    assert [size.files for size in table.sizes(table.folders()).values()] == [2, 2]
    assert table.read().count() == 240


def test_compaction_preserves_concurrent_appends_without_duplicating_rows(
    spark, warehouse, fragmented
):
    compaction = maintenance.Compaction(fragmented)
    compacted = compaction.rewrite()
    warehouse.analytics().append(history(spark, stored(4, "d", days_ago(1))))
    assert values(fragmented.read(), "ingest_seq") == [1, 1, 2, 3, 4]
    compaction.commit(compacted)
    assert values(fragmented.read(), "ingest_seq") == [1, 1, 2, 3, 4]


def test_stale_compaction_commit_is_noop(warehouse, fragmented):
    stale_compaction = maintenance.Compaction(fragmented)
    compacted = stale_compaction.rewrite()
    maintenance.compact(warehouse.analytics())
    stale_compaction.commit(compacted)
    assert values(fragmented.read(), "ingest_seq") == [1, 1, 2, 3]


def test_history_import_is_resumable(spark, warehouse):
    rows = [stored(1, "a"), stored(1, "a"), stored(2, "b", None), stored(9, "c")]
    table = warehouse.analytics()
    import_history(history(spark, *rows[:2]), table)
    import_history(history(spark, *rows), table, appends=2)
    assert values(table.read(), "ingest_seq") == [1, 1, 2, 9]


def test_refresh_overwrites_recent_view(spark, warehouse):
    view = warehouse.recent_view()
    refresh_recent_view(history(spark, stored(1, "gone")), view)
    refresh_recent_view(
        history(spark, stored(2, "old", days_ago(1)), stored(3, "new")), view
    )
    assert values(view.read(), "position", "id") == [(1, "new"), (2, "old")]


@pytest.fixture
def aged(spark):
    """Return rows whose ingest_seq is their age in days, plus one duplicate and one undated row."""
    rows = [stored(age, "a", days_ago(age)) for age in (0, 7, 7, 20, 100, 360, 400)]
    return history(spark, *rows, stored(-1, None, None))


@pytest.mark.parametrize("archive_format", ["avro", "orc"])
def test_archive_restore_is_idempotent(
    spark, warehouse, tmp_path, aged, archive_format
):
    store = TierStore(spark, str(tmp_path / "tiers"), archive_format)
    tiering.export_to_tiers(
        aged.union(aged), store, REFERENCE_TIME, Retention(), tiering.ARCHIVED_TIERS
    )
    assert list(tmp_path.glob(f"tiers/expired/*/day=*/*.{archive_format}"))
    assert list(tmp_path.glob("tiers/cold/*/day=*/*.snappy.parquet"))
    for _ in range(2):
        tiering.restore_archive(store, warehouse.restored())
    restored = values(warehouse.restored().read(), "ingest_seq", "tier")
    assert restored == [(100, "cold"), (360, "cold"), (400, "expired")]
