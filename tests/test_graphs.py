"""Compare connected components, story threads and entity PageRank with brute-force results."""

import random
from datetime import timedelta
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from newsloom.operators.centrality import compute_entity_pagerank
from newsloom.operators.components import connected_components
from newsloom.operators.linking import story_threads
from newsloom.operators.pairs import explode_pairs
from newsloom.schemas import ARTICLE, STRING, STRING_ARRAY, record
from tests.support import (
    REFERENCE_TIME,
    MICROSECOND,
    assert_same_rows,
    make_dataframe,
    collect_records,
    values,
)

NAMES = [f"{first}n {last}o" for first in "ABCDEF" for last in "UVWXYZ"]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    edges = list(pairwise(f"chain{n}" for n in range(150)))
    edges += [("hub", f"spoke{n}") for n in range(150)]
    edges += [("", "x"), ("x", ""), ("y", "z")]
    edges_df = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], record(a=STRING, b=STRING)
    )
    labels = {
        row["node"]: row["component"]
        for row in collect_records(connected_components(edges_df))
    }
    for node, component in find_connected_components(
        set().union(*edges), edges
    ).items():
        assert {other for other in labels if labels[other] == labels[node]} == component


@pytest.mark.parametrize("tile", [64, 3])
def test_story_threads_match_all_pairs_comparison(spark, tile):
    rng = random.Random(5)
    entities_by_id = {
        f"n{n}": set(rng.sample(NAMES, rng.choice([0, 2, 3, 5, 8, 20])))
        for n in range(90)
    }
    entities_by_id |= {f"copy{n}": set(NAMES[:6]) for n in range(60)}
    published = {
        article_id: REFERENCE_TIME
        - timedelta(days=rng.randrange(90))
        + rng.choice([0, 0, 1]) * MICROSECOND
        for article_id in list(entities_by_id)[3:]
    }
    edges = [
        (a, b)
        for a, b in combinations(published, 2)
        if len(entities_by_id[a] & entities_by_id[b]) >= 2
        and abs(published[a] - published[b]) <= timedelta(hours=48)
    ]
    expected = [
        {
            "id": article_id,
            "first": min(component),
            "size": len(component),
            "start": min(map(published.get, component)),
        }
        for article_id, component in find_connected_components(
            entities_by_id, edges
        ).items()
    ]
    articles = [
        {
            "id": article_id,
            "description": ", ".join(sorted(entities)),
            "published": published.get(article_id),
        }
        for article_id, entities in entities_by_id.items()
    ]
    threads_df = story_threads(make_dataframe(spark, articles, ARTICLE), tile=tile)
    assert len(edges) > 20
    assert_same_rows(collect_records(threads_df), expected)


@pytest.mark.parametrize("tile", [64, 3])
def test_entity_pagerank_matches_exact_solution(spark, monkeypatch, tile):
    monkeypatch.setattr("newsloom.operators.centrality._EDGES_PER_SHARE", 7)
    rng = random.Random(6)
    entity_lists = [
        rng.sample(NAMES, size) for size in [0, 1, 2, 2, 2, 2, 3, 3, 3, 6, 6, 12]
    ]
    entity_lists += [
        entity_lists[-1],
        *[["Hub Name", f"Leaf {n}"] for n in range(30)],
        ["Lone Name"],
    ]
    assert_ranks_are_exact(spark, entity_lists, tile)


def test_pair_generation_for_large_overlapping_arrays_is_distributed(spark):
    rng = random.Random(7)
    entity_lists = [
        [f"Name {n}" for n in rng.sample(range(1000), 500)] for _ in range(4)
    ]
    single_row_df = make_dataframe(
        spark, [{"entities": entity_lists[0]}], record(entities=STRING_ARRAY)
    )
    pairs_by_partition = explode_pairs(single_row_df, "entities").groupBy(
        spark_partition_id()
    )
    partition_sizes = values(pairs_by_partition.count(), "count")
    assert sum(partition_sizes) == 500 * 499 / 2 > 3 * max(partition_sizes)
    assert_ranks_are_exact(spark, entity_lists, 64)


def assert_ranks_are_exact(spark, entity_lists, tile_size):
    edges = {pair for entities in entity_lists for pair in permutations(entities, 2)}
    nodes = sorted({source for source, _ in edges})
    adjacency = np.array([[(a, b) in edges for b in nodes] for a in nodes])
    degrees = adjacency.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / degrees, teleport
    )

    rows = [{"entities": sorted(entities)} for entities in entity_lists]
    articles_df = make_dataframe(spark, rows, record(entities=STRING_ARRAY))
    ranks = collect_records(
        compute_entity_pagerank(articles_df, tile=tile_size).orderBy("entity")
    )
    assert [(row["entity"], row["neighbours"]) for row in ranks] == list(
        zip(nodes, degrees)
    )
    assert [row["score"] for row in ranks] == pytest.approx(exact_scores, rel=0.01)
    assert sum(row["score"] for row in ranks) == pytest.approx(1)
