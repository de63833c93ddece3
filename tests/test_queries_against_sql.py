"""Every query with a reference SQL implementation matches the DuckDB result exactly."""

import importlib
import importlib.util

import pytest

from newsloom.plans.catalog import QUERIES
from tests.support import assert_matches_sql


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, datasets, data, name):
    assert_matches_sql(
        QUERIES[name](spark, datasets[data]), datasets[data], get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_has_same_schema_on_edge_case_and_empty_input(
    spark, datasets, name
):
    edge_case_df, empty_input_df = (
        QUERIES[name](spark, datasets[dataset]) for dataset in ("odd", "empty")
    )
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert edge_case_df.toArrow().num_rows > empty_input_df.toArrow().num_rows
