"""PageRank over the graph of entities that co-occur in articles."""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from newsloom.operators.groups import find_skewed_keys, salted_join
from newsloom.operators.pairs import TILE_SIZE, explode_pairs
from newsloom.scratch import cached, materialize

DAMPING = 0.85
TOLERANCE = 0.008

_STEPS_PER_CHECK = 4
_EDGES_PER_SHARE = 50_000
_EDGES_PER_TASK = 5_000_000
_STATE_COLUMNS = ("neighbours", "guess", "before")


def compute_entity_pagerank(
    articles: DataFrame, tolerance: float = TOLERANCE, tile: int = TILE_SIZE
) -> DataFrame:
    """Return each co-occurring ``entity`` with its degree (``neighbours``) and PageRank ``score``.

    Two entities are neighbours if both appear in an article's distinct ``entities``. Scores sum
    to 1, and each is within the relative ``tolerance`` of the exact solution.
    """
    entity_lists = articles.select(sort_array("entities").alias("entities")).distinct()
    pairs = materialize(
        explode_pairs(materialize(entity_lists), "entities", tile).distinct()
    )
    edges = pairs.toDF("source", "entity").union(pairs.select("second", "first"))
    # Iterate on numeric ids, which are much cheaper to shuffle than names.
    nodes = materialize(
        edges.groupBy(col("entity").alias("name"))
        .agg(F.count("*").alias("neighbours"))
        .withColumn("number", monotonically_increasing_id())
    )
    skewed_keys = find_skewed_keys(nodes.select("name", "neighbours"))
    degrees = nodes.select(col("number").alias("entity"), "neighbours")
    with cached(_partition_edges(edges, nodes, skewed_keys)) as sharded_edges:
        scores = _solve_pagerank(degrees, sharded_edges, tolerance).toDF(
            "number", "score"
        )
    return nodes.join(scores, "number").select(
        col("name").alias("entity"), "neighbours", "score"
    )


def _shard_count() -> Column:
    return ceil(col("neighbours") / _EDGES_PER_SHARE)


def _partition_edges(
    edges: DataFrame, nodes: DataFrame, skewed_keys: Mapping[int, int]
) -> DataFrame:
    """Shard the edges of high-degree nodes and add a self-loop to carry each entity's state.

    The result is partitioned and sorted by the join keys, so iterations don't reshuffle it.
    """
    node_ids = nodes.select("name", col("number").alias("entity"))
    shard = pmod(xxhash64("entity"), _shard_count()).alias("share")
    named_edges = edges.withColumnRenamed("entity", "name")
    with_target_ids = salted_join(
        named_edges, node_ids, "name", ["source"], skewed_keys, "inner"
    )
    with_self_loops = with_target_ids.select(
        col("source").alias("name"), "entity"
    ).union(node_ids)
    with_source_ids = salted_join(
        with_self_loops, nodes, "name", ["entity"], skewed_keys, "inner"
    )
    sharded_edges = materialize(
        with_source_ids.select(col("number").alias("source"), shard, "entity")
    )
    parallelism = sharded_edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, sharded_edges.count() // _EDGES_PER_TASK)
    return sharded_edges.repartition(
        num_partitions, "source", "share"
    ).sortWithinPartitions("source", "share")


def _solve_pagerank(
    degrees: DataFrame, sharded_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate to convergence using Chebyshev acceleration, which is valid for undirected graphs.

    Scores are scaled to a mean of 1 during iteration. In an undirected graph they are roughly
    proportional to degree, so degree provides the initial estimate.
    """
    relative_degree = col("neighbours") / degrees.agg(avg("neighbours")).scalar()
    initial_score = (1 - DAMPING) + DAMPING * relative_degree
    state = degrees.withColumn("guess", initial_score).withColumn(
        "before", col("guess")
    )
    momentum = 1.0
    for step in count(1):
        state = _pagerank_step(state, sharded_edges, momentum)
        momentum = 1 / (1 - DAMPING**2 * (2 if step == 1 else momentum) / 4)
        if step % _STEPS_PER_CHECK == 0:
            state = materialize(state)
            if _error_bound(state) <= tolerance:
                return state.select(
                    "entity", col("score") / state.agg(F.count("*")).scalar()
                )


def _error_bound(state: DataFrame) -> float:
    """Return an upper bound on the relative error of any score.

    Residuals of at most r bound the error by r * score / (1 - DAMPING), and residuals of at most
    r * degree bound it by r * degree / (1 - DAMPING). Combining both bounds avoids holding
    high-degree nodes to the same absolute precision as leaves.
    """
    score = col("score")
    degree = col("neighbours")
    min_score_per_edge = state.agg(F.min(greatest(score, lit(1 - DAMPING)) / degree))
    residual = F.abs(score - col("before")) / (1 + degree * min_score_per_edge.scalar())
    (max_residual,) = (
        state.select(residual.alias("residual")).agg(F.max("residual")).first()
    )
    return 2 * (max_residual or 0.0) / (1 - DAMPING)


def _pagerank_step(
    state: DataFrame, sharded_edges: DataFrame, momentum: float
) -> DataFrame:
    """Run one iteration: compute ``score`` from the estimate (``guess``), then update the estimate."""
    contribution = col("guess") / col("neighbours")
    is_self_loop = col("source") == col("entity")
    aggregated = (
        state.withColumnRenamed("entity", "source")
        .withColumn("share", explode(sequence(lit(0), _shard_count() - 1)))
        .join(sharded_edges.hint("merge"), ["source", "share"])
        .groupBy("entity")
        .agg(
            F.sum(when(is_self_loop, 0.0).otherwise(contribution)).alias("received"),
            *[
                F.max(when(is_self_loop, col(name))).alias(name)
                for name in _STATE_COLUMNS
            ],
        )
    )
    score = (1 - DAMPING) + DAMPING * col("received")
    return aggregated.select(
        "entity",
        "neighbours",
        score.alias("score"),
        (momentum * score + (1 - momentum) * col("before")).alias("guess"),
        col("guess").alias("before"),
    )
