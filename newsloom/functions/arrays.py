"""Frequency counts over array columns, so an article's words are counted without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than at every reference."""
    return get(transform(array(value), func), 0)


def value_counts(values: Column) -> Column:
    """Return (value, occurrences) structs, sorted by value, for an array without nulls.

    Run-length encodes the sorted array, so a long text costs O(n log n) rather than O(n^2).
    """
    return evaluate_once(sort_array(values), _run_lengths)


def _run_lengths(ordered: Column) -> Column:
    def index_if_run_end(value: Column, index: Column) -> Column:
        return when(~value.eqNullSafe(get(ordered, index + 1)), index)

    def encode_runs(end_indices: Column) -> Column:
        return transform(
            end_indices,
            lambda end, run_index: struct(
                get(ordered, end).alias("value"),
                (end - coalesce(get(end_indices, run_index - 1), lit(-1))).alias(
                    "occurrences"
                ),
            ),
        )

    return evaluate_once(
        array_compact(transform(ordered, index_if_run_end)), encode_runs
    )


def most_frequent(values: Column, limit: int) -> Column:
    """Return the ``limit`` most frequent distinct values of an array; ties go to the smaller value.

    Most words in a text occur once, so only repeated values are counted. If there are fewer than
    ``limit`` of them, the result is padded with the smallest remaining values.
    """

    def get_top_values(ordered: Column) -> Column:
        duplicates = F.filter(
            ordered, lambda value, index: value == get(ordered, index - 1)
        )
        ranked = transform(
            evaluate_once(duplicates, _run_lengths),
            lambda run: struct(
                (-run["occurrences"]).alias("rank"), run["value"].alias("value")
            ),
        )
        return F.slice(array_union(sort_array(ranked)["value"], ordered), 1, limit)

    return evaluate_once(sort_array(values), get_top_values)
