"""Tests for the heavy-light Jaccard similarity join against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from newsloom.llm import heavy_light, jaccard_join
from newsloom.llm.heavy_light import choose_size_boundary
from newsloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from newsloom.schemas import DOUBLE, INT, record
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    prose,
    collect_results,
    split_on_whitespace,
)
from tests.support import values


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [f"edit{rng.randrange(30)}"]
    return " ".join(words)


def corpus():
    chain_words = prose("chain", 200).split()
    boilerplate = prose("boilerplate", 40)
    texts = [
        *[
            apply_random_edits(prose(size, size), n, n % 5)
            for size in (8, 25, 60, 300)
            for n in range(12)
        ],
        *[apply_random_edits(prose("crowd", 90), n, n % 4) for n in range(150)],
        *[" ".join(chain_words[start : start + 60]) for start in range(0, 70, 7)],
        *[f"{boilerplate} {prose(n, n)}" for n in range(3, 14)],
        *[
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d e f g i j",
            "b a",
            "a b",
            "A  B",
            "a b\n",
        ],
        *["la " * 5, "la " * 50, "la la la la"],
    ]
    return list(enumerate(texts))


ROWS = corpus()


def shingles(text, width=5):
    words = split_on_whitespace(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def links(rows, similarity=SimilarityConfig()):
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    return [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap
        >= similarity.min_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_connected_components(rows):
    """Return each row's connected component as a set of row indices."""
    components = [{idx} for idx in range(len(rows))]
    for a, b in links(rows):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for idx in components[a]:
                components[idx] = components[a]
    return components


def smallest_id(rows, component):
    return min(
        (rows[idx][0] for idx in component if rows[idx][0] is not None), default=None
    )


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(), 2),
        (SimilarityConfig(), 256),
        (SimilarityConfig(2, 55), None),
    ],
    ids=["all heavy", "all light", "by cost"],
)
def test_signatures_alone_find_all_similar_pairs(
    spark, monkeypatch, similarity, boundary
):
    monkeypatch.setattr(heavy_light, "PACK_SHINGLES", 1)
    distinct = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(ROWS)}.values()
    )
    expected = sorted(
        (distinct[a][0], distinct[b][0]) for a, b in links(distinct, similarity)
    )
    assert (
        values(
            find_similar_pairs(documents(spark, ROWS), similarity, boundary), "a", "b"
        )
        == expected
    )


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD_SETS", 10)
    monkeypatch.setattr(heavy_light, "PACK_SETS", 8)
    rows = [
        *ROWS,
        (None, ROWS[40][1]),
        *[(n, ROWS[0][1]) for n in range(1000, 1200)],
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (doc_id, len(shingles(text)), smallest_id(rows, component), len(component))
        for (doc_id, text), component in zip(rows, find_connected_components(rows))
    ]
    result = find_near_duplicates(
        documents(spark, rows).withColumn("component_id", lit("old"))
    )
    assert_same_rows(
        collect_results(
            result, "doc_id", "n_shingles", "component_id", "component_size"
        ),
        expected,
    )


def test_connects_large_component_without_pairwise_comparisons(spark, monkeypatch):
    within = heavy_light._within_packs
    across = heavy_light._across_packs
    candidate_counts = Counter()
    for name, find_candidates in {
        "_within_packs": within,
        "_across_packs": across,
    }.items():

        def count_candidates(postings, name=name, find_candidates=find_candidates):
            candidates = find_candidates(postings)
            candidate_counts[name] = candidates.count()
            return candidates

        monkeypatch.setattr(heavy_light, name, count_candidates)
    rows = [(doc_id, f"{prose('base', 100)} visitor{doc_id}") for doc_id in range(2000)]
    assert collect_results(
        find_near_duplicates(documents(spark, rows)), "component_id"
    ) == {(0,): 2000}
    assert len(candidate_counts) == 2 and candidate_counts.total() == 0


def test_keeps_one_row_per_component(spark):
    rows = [*ROWS[:30], *EDGE_CASE_ROWS, (901, "")]
    expected = {
        row
        for row, component in zip(rows, find_connected_components(rows))
        if row[0] == smallest_id(rows, component)
    }
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(collect_results(deduplicated, "doc_id", "text"), expected)


def test_size_boundary_increases_with_scan_cost(spark):
    def get_boundary(posting_list_length):
        posting_list_length *= heavy_light.SUBSET_COST
        set_costs = [
            (prefix, float(prefix * posting_list_length))
            for prefix in (2, 5, 20, 100, 5000)
        ]
        return choose_size_boundary(
            documents(spark, set_costs, record(prefix=INT, scan_cost=DOUBLE))
        )

    assert [
        get_boundary(1),
        get_boundary(3),
        get_boundary(10),
        get_boundary(10**6),
    ] == [2, 5, 20, 100]


def test_empty_input_has_no_components(spark):
    assert not collect_results(
        find_near_duplicates(documents(spark, [])), "component_id"
    )
