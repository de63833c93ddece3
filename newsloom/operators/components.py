"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from newsloom.operators.groups import find_skewed_keys, salted_join
from newsloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected by the edges (``a``, ``b``).

    The label is one of the component's own nodes. Each step maps every node to a representative:
    the first node in its neighbourhood under a pseudo-random order. This shrinks any graph, even a
    long chain, by a constant fraction, so the step count is logarithmic and total work is linear.
    Skew from high-degree nodes is handled by partial aggregation and salted joins.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    steps = []
    while not remaining_edges.isEmpty():
        representatives = materialize(
            _choose_representatives(remaining_edges, step=len(steps))
        )
        mapping = representatives.select("node", "name")
        skewed_keys = find_skewed_keys(representatives.select("node", "degree"))
        steps.append((mapping, skewed_keys))
        remaining_edges = materialize(
            _normalize_edges(_relabel_edges(remaining_edges, mapping, skewed_keys))
        )

    labels = remaining_edges.toDF("node", "component")
    # A representative is only chosen within its neighbourhood, so the same skewed keys apply here.
    for mapping, skewed_keys in reversed(steps):
        next_step_labels = labels.toDF("name", "component")
        labels = salted_join(
            mapping, next_step_labels, "name", ["node"], skewed_keys
        ).select("node", coalesce("component", "name").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Return each ``node`` with its representative (``name``) and its ``degree``.

    On even steps a leaf maps to its neighbour, which contracts a star of any size in one step.
    """
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    candidates = [
        struct(xxhash64(lit(step), endpoint), col(endpoint).alias("name"))
        for endpoint in ("node", "other")
    ]
    representative = F.min(least(*candidates))["name"]
    if step % 2 == 0:
        representative = when(count("*") == 1, F.min("other")).otherwise(representative)
    return (
        edges.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(representative.alias("name"), count("*").alias("degree"))
    )


def _relabel_edges(
    edges: DataFrame, mapping: DataFrame, skewed_keys: Mapping[int, int]
) -> DataFrame:
    for endpoint in "ab":
        endpoint_mapping = mapping.toDF(endpoint, f"new_{endpoint}")
        edges = salted_join(
            edges, endpoint_mapping, endpoint, ["a", "b"], skewed_keys, "inner"
        )
    return edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
