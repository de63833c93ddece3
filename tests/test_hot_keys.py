"""Per-key operators give exact results and avoid skew when a hot key holds half of all rows."""

import random
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from newsloom.operators.groups import (
    last_per_key,
    salted_lookup,
    top_per_key,
    with_group_totals,
)
from newsloom.operators.ordered import with_position_and_previous, with_position
from newsloom.schemas import LONG, STRING, record
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_query_plan,
    collect_records,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

_rng = random.Random(3)
ROWS = [
    {
        "key": _rng.choice(["hot", _rng.choice(["", *"abcdefghijklmnopqrstuvwxyz"])]),
        "number": number,
        "value": _rng.choice([None] * 300 + [number]),
    }
    for number in _rng.sample(range(4000), 4000)
]
ROWS_BY_KEY = {
    key: list(group)
    for key, group in groupby(
        sorted(ROWS, key=itemgetter("key", "number")), itemgetter("key")
    )
}


@pytest.fixture
def rows(spark):
    return make_dataframe(spark, ROWS, record(key=STRING, number=LONG, value=LONG))


def collect_and_assert_balanced(df):
    """Collect the rows and assert that every partition holds less than a third of them."""
    records = collect_records(df.withColumn("task", spark_partition_id()))
    partition_sizes = Counter(row.pop("task") for row in records)
    assert max(partition_sizes.values()) < len(records) / 3
    return records


def test_salted_lookup_spreads_hot_key_across_partitions(spark, rows):
    name_by_key = {"hot": "x", "": "y", "never asked": "z"}
    lookup_rows = [{"key": key, "name": name} for key, name in name_by_key.items()]
    lookup_df = make_dataframe(spark, lookup_rows, record(key=STRING, name=STRING))
    joined_df = salted_lookup(rows, lookup_df, "key", ["number"])
    assert_same_rows(
        collect_and_assert_balanced(joined_df),
        [row | {"name": name_by_key.get(row["key"])} for row in ROWS],
    )


def test_group_totals_are_added_to_every_row(rows):
    totals_df = with_group_totals(
        rows, "key", ["number"], size=(F.sum, lit(1)), least=(F.min, "number")
    )
    expected = [
        row | {"size": len(group), "least": group[0]["number"]}
        for group in ROWS_BY_KEY.values()
        for row in group
    ]
    assert_same_rows(collect_and_assert_balanced(totals_df), expected)


def test_position_and_previous_value_carry_across_partitions(rows):
    expected = []
    for group in ROWS_BY_KEY.values():
        previous = None
        for position, row in enumerate(group, start=1):
            expected.append(row | {"position": position, "previous": previous})
            previous = previous if row["value"] is None else row["value"]
    assert_same_rows(
        collect_and_assert_balanced(
            with_position_and_previous(rows, "key", ["number"], carry="value")
        ),
        expected,
    )


def test_global_row_numbering_is_distributed(rows):
    numbered_rows = collect_and_assert_balanced(with_position(rows, [desc("number")]))
    assert_same_rows(
        numbered_rows, [{"position": 4000 - row["number"]} | row for row in ROWS]
    )


def test_last_and_top_per_key_reduce_rows_before_shuffle(rows):
    last_df = last_per_key(rows, ["key"], ["number"])
    assert "partial_max_by" in get_query_plan(last_df)
    assert_same_rows(
        collect_records(last_df), [group[-1] for group in ROWS_BY_KEY.values()]
    )

    top_df = top_per_key(rows, ["key"], ["number"], 2, "rank").drop("rank")
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_same_rows(
        collect_records(top_df),
        [row for group in ROWS_BY_KEY.values() for row in group[:2]],
    )
