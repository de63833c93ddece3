"""Generate element pairs from array columns, distributing large arrays across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

TILE_SIZE = 64


def explode_pairs(df: DataFrame, column: str, tile_size: int = TILE_SIZE) -> DataFrame:
    """Explode the array ``column`` into one row per pair, with ``first`` preceding ``second``.

    Each array is split into tiles, and tile pairs are repartitioned before their elements are
    exploded, so no shuffled row produces more than ``tile_size`` squared pairs.
    """
    other_cols = df.drop(column).columns
    starts = sequence(lit(1), greatest(size(column), lit(1)), lit(tile_size))
    tiles = transform(starts, lambda start: F.slice(column, start, tile_size))
    remaining_tiles = F.slice("_tiles", col("_row") + 1, size("_tiles"))
    offset = when(col("_distance") == 0, col("_place") + 1).otherwise(0)
    # Set the partition count explicitly, or AQE would coalesce based on the small input size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.filter(size(column) > 1)
        .select(*other_cols, tiles.alias("_tiles"))
        .select("*", posexplode("_tiles").alias("_row", "_firsts"))
        .select(
            *other_cols,
            "_firsts",
            posexplode(remaining_tiles).alias("_distance", "_seconds")
        )
        .repartition(num_partitions, *other_cols, "_firsts", "_seconds")
        .select("*", posexplode("_firsts").alias("_place", "first"))
        .select(
            *other_cols,
            "first",
            explode(F.slice("_seconds", offset + 1, tile_size)).alias("second")
        )
    )
