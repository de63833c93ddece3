"""Tests that table writes are atomic, idempotent per micro-batch, and lossless."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from newsloom.schemas import HISTORY, LONG, STRING, record
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.table import Table
from tests.odd_rows import CATEGORIES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    history,
    collect_records,
    count_executed_stages,
    stored,
    values,
)

VERSIONED_SCHEMA = record(id=STRING, version=LONG)


def versions(spark, *pairs):
    return make_dataframe(
        spark,
        [dict(zip(VERSIONED_SCHEMA.names, pair)) for pair in pairs],
        VERSIONED_SCHEMA,
    )


def test_create_if_absent_preserves_rows_and_validates_layout(spark, warehouse):
    table = warehouse.analytics()
    table.create_if_absent()
    table.append(history(spark, stored(1, "a")))
    warehouse.analytics().create_if_absent()
    assert values(table.read(), "id") == ["a"]
    with pytest.raises(ValueError, match="was created as"):
        Table(
            spark, table.root.path, table.schema, partition_by=["day"]
        ).create_if_absent()


def test_analytics_table_is_zstd_parquet_partitioned_by_day_and_category(
    spark, warehouse
):
    table = warehouse.analytics()
    table.append(history(spark, stored(1, "a"), stored(2, "b")))
    (file,) = Path(table.root.path).glob(
        "data/write=*/day=2024-01-31/category=science/*"
    )
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_edge_case_partition_values_round_trip(spark, warehouse):
    rows = [
        stored(n, "a", category=category or None)
        for n, category in enumerate(CATEGORIES)
    ]
    rows += [
        stored(year, "b", datetime(year, 6, 1, tzinfo=UTC)) for year in (99, 1582, 9999)
    ]
    table = warehouse.analytics()
    table.append(history(spark, *rows))
    assert_same_rows(
        collect_records(table.read().select(*HISTORY.names)),
        collect_records(history(spark, *rows)),
    )
    assert table.sizes(table.folders()).keys() == set(table.folders())


def make_keyed_table(spark, path, **kwargs):
    return KeyedTable(
        spark, str(path), VERSIONED_SCHEMA, key=["id"], version=["version"], **kwargs
    )


@pytest.mark.parametrize("keep", [1, 3])
def test_keyed_table_files_contain_only_latest_versions(spark, tmp_path, keep):
    table = make_keyed_table(spark, tmp_path, keep=keep)
    rng = random.Random(2)
    upserted = set()
    for _ in range(4):
        batch = [(rng.choice(["a", "A", ""]), rng.randrange(30)) for _ in range(15)]
        table.upsert(versions(spark, *batch))
        upserted.update(batch)
        ranks = {
            row: sum(other[0] == row[0] and other > row for other in upserted)
            for row in upserted
        }
        raw_df = spark.read.parquet(*table.read().inputFiles())
        assert values(raw_df, "id", "version") == sorted(
            row for row in upserted if ranks[row] < keep
        )


@pytest.mark.parametrize(
    ("buckets", "stages", "files"), [(8, 2, 8), (16, 2, 16), (4, 2, 8), (5, 3, 5)]
)
def test_upsert_shuffles_once_when_buckets_align_with_partitions(
    spark, tmp_path, many_tasks, buckets, stages, files
):
    keys = [None, "", *sorted(map(str, range(200)))]
    df = versions(
        spark, *[(key, version) for key in keys for version in (None, 1, 2, 2)]
    )
    table = make_keyed_table(spark, tmp_path, buckets=buckets)
    assert count_executed_stages(spark, lambda: table.upsert(df)) == stages
    table.upsert(versions(spark))
    assert len(table.read().inputFiles()) == files
    assert values(table.read(), "id", "version") == [(key, 2) for key in keys]


def test_existing_table_keeps_original_bucket_hash_function(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    keys = "abcdefgh"
    table.buckets.root.publish_record("_definitions/buckets", {"buckets": 4})
    initial_df = versions(spark, *[(key, 1) for key in keys])
    table.buckets.append(initial_df.withColumn("bucket", pmod(xxhash64("id"), lit(4))))
    table.upsert(versions(spark, *[(key, 2) for key in keys]))
    assert values(table.read(), "id", "version") == [(key, 2) for key in keys]
    assert values(table.read_key("a"), "version") == [2]


def test_single_key_writes_and_lookups_touch_only_one_bucket(spark, tmp_path):
    df = versions(spark, *[(f"{n}", n) for n in range(50)])
    make_keyed_table(spark, tmp_path, buckets=5).upsert(df)
    table = make_keyed_table(spark, tmp_path, buckets=99)
    for change in (
        lambda: table.upsert(versions(spark, ("7", 70))),
        lambda: table.delete(col("id") == "8"),
    ):
        folders_before = set(table.buckets.folders())
        change()
        assert (
            len(folders_before),
            len(folders_before & set(table.buckets.folders())),
        ) == (5, 4)
    for result_df in (table.lookup(versions(spark, ("7", None))), table.read_key("7")):
        assert values(result_df, "version") == [70] and len(result_df.inputFiles()) == 1


@pytest.mark.parametrize("change", ["first upsert", "upsert", "delete"])
def test_concurrent_writes_to_same_bucket_do_not_lose_updates(
    spark, tmp_path, monkeypatch, change
):
    slow_writer, fast_writer = (
        make_keyed_table(spark, tmp_path, buckets=1) for _ in "12"
    )
    if change != "first upsert":
        fast_writer.upsert(versions(spark, ("ours", 1)))
    original_stage = slow_writer.buckets.stage
    pending_rows = [("theirs", 1)]

    def stage_with_concurrent_upsert(*args, **kwargs):
        if pending_rows:
            fast_writer.upsert(versions(spark, pending_rows.pop()))
        return original_stage(*args, **kwargs)

    monkeypatch.setattr(slow_writer.buckets, "stage", stage_with_concurrent_upsert)
    if change == "delete":
        slow_writer.delete(col("id") == "ours")
    else:
        slow_writer.upsert(versions(spark, ("ours", 2)))
    expected = [("theirs", 1)] if change == "delete" else [("ours", 2), ("theirs", 1)]
    assert values(fast_writer.read(), "id", "version") == expected
