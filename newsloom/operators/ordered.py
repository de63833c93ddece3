"""Distributed row numbering and lag for sequences too large for one task.

A standard window sorts a whole key, or the whole table, in one task. These operators
range-partition the rows evenly, process each partition independently, and use a one-row summary
per partition to carry results across partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from newsloom.scratch import checkpoint_rows


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order_by``, which must be a total order, and add a 1-based ``position`` column."""
    partitioned = _slice(df, order_by)
    summary = partitioned.groupBy("_slice").agg(count("*"), F.min("_index"))
    stats = sorted(summary.collect())
    rows_before = accumulate((size for _, size, _ in stats), initial=0)
    offsets = {
        part_id: preceding + 1 - min_index
        for (part_id, _, min_index), preceding in zip(stats, rows_before)
    }
    offset_array = lit(
        [offsets.get(part_id, 0) for part_id in range(max(offsets, default=0) + 1)]
    )
    position = col("_index") + get(offset_array, col("_slice"))
    return partitioned.select(position.alias("position"), *df.columns)


def with_position_and_previous(
    df: DataFrame, key: str, order_by: Sequence[Column | str], carry: str
) -> DataFrame:
    """Add ``position`` and ``previous`` per non-null key. ``order_by`` must be a total order.

    ``position`` is the 1-based row number within the key. ``previous`` is the last non-null value
    of the ``carry`` column in the key's preceding rows.
    """
    partitioned = _slice(df, [key, *order_by])
    local_window = Window.partitionBy("_slice", key).orderBy("_index")
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    local_results = partitioned.withColumns(
        {
            "_number": row_number().over(local_window).cast("long"),
            "_previous": last(carry, ignorenulls=True).over(preceding_window),
        }
    )
    # Safe to broadcast: there is at most one row per shuffle partition.
    carryover = broadcast(_partition_carryover(partitioned, key, carry))
    return local_results.join(carryover, ["_slice", key], "left").select(
        *df.columns,
        (col("_number") + coalesce("_rows", lit(0))).alias("position"),
        coalesce("_previous", "_carried").alias("previous"),
    )


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding partition id ``_slice`` and a consecutive local ``_index``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        "_slice": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    return checkpoint_rows(ordered.withColumns(index_cols))


def _partition_carryover(partitioned: DataFrame, key: str, carry: str) -> DataFrame:
    """For each partition's first key, return its preceding row count and last non-null value."""
    index = col("_index")
    bounds = partitioned.groupBy("_slice").agg(
        F.min(key).alias("opening"),
        F.max(struct(col(key).alias("key"), (-index).alias("minus_start"))).alias(
            "closing"
        ),
        F.max(index).alias("end"),
        max_by(
            struct(col(key).alias("key"), col(carry).alias("value")),
            when(col(carry).isNotNull(), index),
        ).alias("filled"),
    )
    last_non_null = col("filled")
    last_group = col("closing")
    last_keys = bounds.select(
        "_slice",
        last_group["key"].alias(key),
        lit(True).alias("_closes"),
        (col("end") + last_group["minus_start"] + 1).alias("_rows"),
        when(last_non_null["key"] == last_group["key"], last_non_null["value"]).alias(
            "_carried"
        ),
    )
    first_keys = bounds.select(
        "_slice", col("opening").alias(key), lit(False).alias("_closes")
    )
    running_window = Window.partitionBy(key).orderBy("_slice", "_closes")
    return (
        last_keys.unionByName(first_keys, allowMissingColumns=True)
        .withColumns(
            {
                "_rows": F.sum("_rows").over(running_window),
                "_carried": last("_carried", ignorenulls=True).over(running_window),
            }
        )
        .filter(~col("_closes"))
        .drop("_closes")
    )
