"""Per-key aggregations and joins that handle data skew."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from newsloom.schemas import make_unique_column_name

_SALT = "_salt"
_MIN_ROWS_PER_SALT = 64
_TASK_GROUPS = 512


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first.

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    return _one_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _one_per_key(df, keys, order_by, min_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark also applies a row number limit before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def find_skewed_keys(key_counts: DataFrame) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salt buckets it needs.

    ``key_counts`` has two columns: a key and its row count. The target bucket size is half the
    average partition size, so at most two keys per shuffle partition are returned.
    """
    key_counts = key_counts.toDF("key", "rows")
    bucket_size = key_counts.agg(
        F.sum("rows") / (2 * _num_shuffle_partitions(key_counts))
    ).scalar()
    num_salts = ceil(col("rows") / greatest(bucket_size, lit(_MIN_ROWS_PER_SALT)))
    return dict(
        key_counts.filter(num_salts > 1).select(xxhash64("key"), num_salts).collect()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
    skewed_keys: Mapping[int, int],
    how: Literal["inner", "left"] = "left",
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``, salting ``skewed_keys`` to spread them across tasks.

    Left rows with a skewed key are salted by ``spread_by``, which should have high cardinality
    within the key. Matching right rows are replicated once per salt. Other keys join as usual.
    """
    if not skewed_keys:
        return left.join(right, key, how)
    # Cast so that equal keys hash the same on both sides, even if their numeric widths differ.
    key_hash = xxhash64(col(key).try_cast(left.schema[key].dataType.simpleString()))
    salt_counts = map_from_arrays(
        lit(list(skewed_keys)), lit(list(skewed_keys.values()))
    )
    num_salts = when(key_hash.isin(list(skewed_keys)), salt_counts[key_hash]).otherwise(
        1
    )
    salt_col = make_unique_column_name(_SALT, left, right)
    salted = left.withColumn(salt_col, pmod(F.hash(*spread_by), num_salts))
    replicated = right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def salted_lookup(
    left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Detect skewed keys by counting them in ``left``, then perform a left ``salted_join``."""
    return salted_join(
        left, right, key, spread_by, find_skewed_keys(left.groupBy(key).count())
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Each aggregation is ``name=(agg_func, value)``, where ``agg_func`` is ``F.sum``, ``F.min`` or
    ``F.max``. Partial aggregates are computed per salt bucket and then merged. Rows with a null
    key belong to no group and get nulls.
    """
    salted = _with_salt(df, spread_by)
    partial_aggs = salted.groupBy(key, _SALT).agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(final_aggs, [key, _SALT], "left").drop(_SALT)


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SALT, pmod(xxhash64(*spread_by), lit(4 * _num_shuffle_partitions(df)))
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose ``keys`` have a null-safe match in ``right``."""
    return _null_safe_key_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose ``keys`` have no null-safe match in ``right``."""
    return _null_safe_key_join(left, right, keys, "left_anti")


def _null_safe_key_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Spark can only split skewed keys on the left of semi and anti joins, so deduplicate the right.
    right_keys = right.select(*keys).distinct().select(struct(*keys).alias("_listed"))
    return left.join(right_keys, struct(*keys) == col("_listed"), how)


def sketch_merge_group() -> Column:
    """Return a grouping column for merging sketches in two stages.

    Without it, a single task would merge a key's sketches from every scan task.
    """
    return pmod(spark_partition_id(), lit(_TASK_GROUPS)).alias("_task_group")
