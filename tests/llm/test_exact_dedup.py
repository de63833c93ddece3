"""Tests for exact deduplication, including chunked fingerprints and hash collisions."""

import pytest
from pyspark.sql.functions import lit

from newsloom.llm.exact_dedup import (
    BASE,
    PRIME,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    by_id,
    documents,
    lowered,
    prose,
    collect_results,
)
from tests.support import values

LARGE_TEXT = prose("huge", 40_000)
ROWS = [
    (1, "Same text"),
    (7, "SAME TEXT"),
    (None, "same text"),
    (2, "same text "),
    (3, LARGE_TEXT),
    (4, LARGE_TEXT.upper()),
    (5, LARGE_TEXT[:100_000] + "?" + LARGE_TEXT[100_001:]),
    *[(doc_id, "a text with very many copies") for doc_id in range(1000, 1400)],
    *EDGE_CASE_ROWS,
]


def assert_exact_duplicate_groups(spark, rows, **options):
    groups = {}
    for row in rows:
        groups.setdefault(lowered(row[1]), []).append(row)
    expected = [
        (doc_id, keep_id, len(group), doc_id == keep_id)
        for group in groups.values()
        for keep_id, _ in [max(group, key=by_id)]
        for doc_id, _ in group
    ]
    result = find_exact_duplicates(
        documents(spark, rows).withColumn("kept", lit("old")), **options
    )
    assert_same_rows(
        collect_results(result, "doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_duplicate_groups_match_grouping_by_full_text(spark, many_tasks):
    assert_exact_duplicate_groups(spark, ROWS)


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    texts = ["abcdef", "abcdfe", "bacdef", "ABCDEF", "abcdfe"]
    assert_exact_duplicate_groups(spark, list(enumerate(texts)), chunk_bytes=2, prime=2)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_fingerprint_matches_polynomial_hash_for_any_chunk_size(spark, chunk_bytes):
    text = "Ünïcode is cut Within characters 📰 " * 5
    encoded = lowered(text).encode()
    expected = sum(byte * BASE**pos for pos, byte in enumerate(encoded)) % PRIME
    fingerprints = compute_fingerprints(documents(spark, [(1, text)] * 3), chunk_bytes)
    assert values(fingerprints, "rows", "fingerprint.*") == [
        (3, len(encoded), expected)
    ]


def test_empty_input_has_no_duplicates(spark):
    assert_exact_duplicate_groups(spark, [])
