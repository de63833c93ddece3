"""Tests that the cell store ranks versions once, at message level. Malformed payloads are synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from newsloom.operators.parsing import parse_messages
from newsloom.operators.versions import messages_to_puts
from newsloom.schemas import CELL, MESSAGE
from newsloom.settings import Settings
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Warehouse
from newsloom.streaming.ingest import CellIngest
from tests.support import (
    REFERENCE_TIME,
    assert_same_rows,
    days_ago,
    make_dataframe,
    make_message,
    payload,
    get_query_plan,
    collect_records,
    values,
)


def make_title_puts(spark, *ages):
    """Build puts for a single title cell, each with its age in days as the value."""
    cell = {"row_key": "a", "qualifier": "title"}
    puts = [
        {"written_at": days_ago(age), "put_id": age, "cell_value": str(age)}
        for age in ages
    ]
    return make_dataframe(spark, [cell | put for put in puts], CELL)


def read_version_ranks(table):
    return values(table.read_ranked(), "version_rank", "cell_value")


def test_messages_are_reduced_before_splitting_into_puts(
    spark, storage, topic, monkeypatch
):
    plans, original_stage = [], Table.stage

    def capture_plan_and_stage(table, rows, as_is=False):
        plans.append(get_query_plan(rows))
        return original_stage(table, rows, as_is)

    monkeypatch.setattr(Table, "stage", capture_plan_and_stage)
    topic.send(make_message(0, payload("a")), make_message(1, payload("b")))
    ingest = CellIngest(spark, Settings(storage, topic.source(), clock=REFERENCE_TIME))
    ingest.run()

    (plan,) = plans
    assert not re.search(r"hashpartitioning\(.*qualifier", plan)
    assert "partial_max_by" in plan and "row_number(), 3, Partial" in plan
    assert not re.search("Exchange|Window", get_query_plan(ingest.read()))


@pytest.mark.parametrize("keep", [1, 3])
def test_message_ingest_matches_upserting_individual_puts(spark, storage, topic, keep):
    first_batch = [
        *[make_message(n, payload("a", title=f"Version {n}")) for n in range(5)],
        make_message(4, payload("a", title="Version 4")),
        make_message(5, payload("tied", title="Lost"), arrived_at=REFERENCE_TIME),
        make_message(
            0, payload("tied", title=None), partition=1, arrived_at=REFERENCE_TIME
        ),
        make_message(6, payload("")),
        make_message(7, payload("", title="Undated")) | {"arrived_at": None},
        make_message(8, payload("unplaced")) | {"msg_offset": None},
        make_message(9, payload(None)),
        make_message(10, b"<html>"),
        make_message(11, None),
    ]
    late_batch = [
        make_message(12, payload("a", title="Too old"), arrived_at=days_ago(9)),
        make_message(13, payload("a", title="Newest")),
        make_message(14, payload("tied", title="Lost too"), arrived_at=REFERENCE_TIME),
    ]
    storage = replace(storage, cell_versions=keep)
    ingest = CellIngest(spark, Settings(storage, topic.source(), clock=REFERENCE_TIME))
    reference_table = Warehouse(spark, replace(storage, cell_table="by_puts")).cells()
    for batch in (first_batch, [], late_batch):
        topic.send(*batch)
        ingest.run()
        reference_table.upsert(
            messages_to_puts(parse_messages(make_dataframe(spark, batch, MESSAGE)))
        )
        assert_same_rows(
            collect_records(ingest.table.read_ranked()),
            collect_records(reference_table.read_ranked()),
        )

    title_versions_df = ingest.read().filter("row_key = 'a' AND qualifier = 'title'")
    latest_versions = [(1, "Newest"), (2, "Version 4"), (3, "Version 3")]
    assert (
        values(title_versions_df, "version_rank", "cell_value")
        == latest_versions[:keep]
    )


def test_all_write_operations_maintain_version_ranks(spark, warehouse):
    table = warehouse.cells()
    assert read_version_ranks(table) == []
    table.upsert_distinct(make_title_puts(spark, 5, 3))
    assert read_version_ranks(table) == [(1, "3"), (2, "5")]
    table.upsert(make_title_puts(spark, 4, 1, 1))
    assert read_version_ranks(table) == [(1, "1"), (2, "3"), (3, "4")]
    table.delete(col("cell_value") == "1")
    assert read_version_ranks(table) == [(1, "3"), (2, "4")]
    table.overwrite_distinct(make_title_puts(spark, 9, 8))
    assert read_version_ranks(table) == [(1, "8"), (2, "9")]
    assert table.read().columns == table.read_key("a").columns == table.schema.names


def test_missing_version_ranks_are_computed_on_read(spark, warehouse):
    table = warehouse.cells()
    table.buckets.root.publish_record("_definitions/buckets", {"buckets": 1})
    table.buckets.append(make_title_puts(spark, 2, 1).withColumn("bucket", lit(0)))
    assert read_version_ranks(table) == [(1, "1"), (2, "2")]


def test_version_retention_limit_can_be_changed(spark, storage):
    one_version_table, two_version_table, three_version_table = (
        Warehouse(spark, replace(storage, cell_versions=max_versions)).cells()
        for max_versions in (1, 2, 3)
    )
    one_version_table.upsert(make_title_puts(spark, 3, 4))
    assert read_version_ranks(three_version_table) == [(1, "3")]
    three_version_table.upsert(make_title_puts(spark, 1, 2))
    assert read_version_ranks(two_version_table) == [(1, "1"), (2, "2")]
    assert read_version_ranks(one_version_table) == [(1, "1")]
