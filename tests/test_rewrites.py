"""Tests that table rewrites run in parallel, without a shuffle, and only when needed."""

import pytest

from newsloom.jobs.maintenance import compact
from newsloom.sources.table import Table
from tests.support import (
    days_ago,
    history,
    get_query_plan,
    stored,
    values,
)


@pytest.fixture
def rewrites(monkeypatch):
    """Record the table path and DataFrame of each write that reads from its target table."""
    captured, original_stage = [], Table.stage

    def stage_spy(table, rows, as_is=False):
        if any(f"{table.root.path}/" in file for file in rows.inputFiles()):
            captured.append((table.root.path, rows))
        return original_stage(table, rows, as_is)

    monkeypatch.setattr(Table, "stage", stage_spy)
    return captured


def assert_partitioned_without_shuffle(spark, rewrites, num_partitions):
    ((_, df),) = rewrites
    assert "Exchange" not in get_query_plan(df)
    assert df.rdd.getNumPartitions() == min(
        num_partitions, spark.sparkContext.defaultParallelism
    )


def test_compaction_does_not_shuffle(spark, warehouse, rewrites):
    table = warehouse.analytics()
    for offset in (0, 12):
        table.append(
            history(spark, *[stored(offset + n, "a", days_ago(n)) for n in range(12)])
        )
    compact(table)
    assert_partitioned_without_shuffle(spark, rewrites, 12)
    assert [size.files for size in table.sizes(table.folders()).values()] == [1] * 12
    assert values(table.read(), "ingest_seq") == list(range(24))
