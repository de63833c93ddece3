"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from newsloom.operators.serving import get_article
from newsloom.plans.catalog import QUERIES
from tests.support import days_ago, history, get_query_plan, stored


@pytest.fixture
def large_scans(spark):
    """Split inputs into many partitions to simulate large scans."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    shuffles = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffles]


@pytest.mark.parametrize(
    "name", ["parse_wire", "hot_filter", "hot_rule_audit", "assign_id"]
)
def test_payloads_are_parsed_once_and_not_shuffled(spark, data_dir, large_scans, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert plan.count("from_json") == 1
    assert get_shuffled_columns(plan) == []


@pytest.mark.parametrize(
    "name", ["extract_keywords", "score_sentiment", "assign_topics"]
)
def test_text_enrichment_runs_map_side(spark, data_dir, large_scans, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert (
        "ReadSchema: struct<ingest_seq:bigint,id:string,title:string,description:string>"
        in plan
    )
    assert len(get_shuffled_columns(plan)) == 1
    assert not re.search(r"first\(description|Join|Python", plan)


def test_recent_articles_query_avoids_global_sort(spark, data_dir):
    plan = get_query_plan(QUERIES["recent_articles"](spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert get_shuffled_columns(plan) == []


def test_id_filter_is_pushed_down_and_scan_avoids_shuffle(spark, warehouse):
    table = warehouse.hot()
    for article_id in "ab":
        table.upsert(history(spark, stored(1, article_id)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(id,a\)",
        get_query_plan(get_article(table.read(), "a")),
    )
    assert get_shuffled_columns(get_query_plan(table.read())) == []


def test_bulk_lookups_shuffle_each_side_once(spark, data_dir, many_tasks):
    assert (
        len(
            get_shuffled_columns(
                get_query_plan(QUERIES["get_articles"](spark, data_dir))
            )
        )
        == 2
    )


def test_lookup_on_empty_table_skips_join(spark, warehouse):
    assert "Join" not in get_query_plan(
        warehouse.hot().lookup(history(spark, stored(1, "a")))
    )


def test_day_and_category_filters_prune_partitions(spark, warehouse):
    table = warehouse.analytics()
    table.append(history(spark, stored(1, "a"), stored(2, "b", days_ago(1))))
    plan = get_query_plan(
        table.read().filter("day = '2024-01-31' AND category = 'science'")
    )
    assert re.search(r"PartitionFilters: .*2024-01-31.*science", plan)
