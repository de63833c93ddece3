"""Tests for Wu-Manber decontamination against a brute-force n-gram search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from newsloom.llm.decontamination import find_contamination
from newsloom.llm.wu_manber import WordStream, build_window_patterns
from newsloom.schemas import LONG, STRING, record
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    plain_words,
    prose,
    collect_results,
)
from tests.support import get_query_plan

ITEM = record(item_id=LONG, text=STRING)
PASSAGE = prose("item", 30)
ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (10, " ".join(PASSAGE.split()[10:25])),
    (2, "Two words"),
    (2, "école"),
    (3, "la " * 40),
    (None, "an item without an id"),
    (4, None),
    (5, "..."),
]
ROWS = [
    (1, f"{prose(1, 50)} {PASSAGE.upper().replace(' ', ', ')} {prose(2, 50)}"),
    (2, " ".join(PASSAGE.split()[:12])),
    (3, " ".join(PASSAGE.split()[12:])),
    (4, f"{prose(3, 38)} two-words"),
    (5, f"{prose(4, 39)} two words"),
    (6, "tw owords and twowords and two"),
    (7, "words " + "la " * 500),
    (8, "An item without an ID."),
    (9, f"{prose(5, 150_000)} {PASSAGE}"),
    *EDGE_CASE_ROWS,
]


def occurrences(texts, items, window_size):
    """Find all matches by brute force, as (text index, position, length, item index) tuples."""
    items_by_ngram = {}
    for item_idx, words in enumerate(map(plain_words, items)):
        length = min(window_size, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            items_by_ngram.setdefault(tuple(words[start : start + length]), set()).add(
                item_idx
            )
    lengths = set(map(len, items_by_ngram))
    return {
        (text_idx, pos, length, item_idx)
        for text_idx, words in enumerate(map(plain_words, texts))
        for length in lengths
        for pos in range(len(words) - length + 1)
        for item_idx in items_by_ngram.get(tuple(words[pos : pos + length]), ())
    }


_texts = st.lists(st.text("ab B.é", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(_texts, _texts, st.integers(1, 6))
def test_search_matches_brute_force(texts, items, window_size):
    stream = WordStream(pa.array(texts, pa.string()))
    actual = {
        (
            stream.owners[pos],
            pos - stream.firsts[stream.owners[pos]],
            patterns.length,
            item_idx,
        )
        for patterns in build_window_patterns(pa.array(items, pa.string()), window_size)
        for batch in patterns.occurrences(stream)
        for pos, item_idx in zip(*batch)
    }
    assert actual == occurrences(texts, items, window_size)


def test_shift_table_skips_most_positions():
    (patterns,) = build_window_patterns(
        pa.array([prose(seed, 30) for seed in range(100)]), 13
    )
    stream = WordStream(pa.array([prose("clean", 20_000)]))
    probed, block_hashes = [], stream.block_hashes
    stream.block_hashes = lambda starts, block: probed.extend(starts) or block_hashes(
        starts, block
    )
    assert len(patterns.stops(stream)) < 200
    assert len(probed) < 20_000 / 8


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_contamination_results_match_brute_force(spark, shard_bytes):
    hits = occurrences([text for _, text in ROWS], [text for _, text in ITEMS], 13)
    expected = []
    for row_idx, (doc_id, text) in enumerate(ROWS):
        doc_hits = [hit for hit in hits if hit[0] == row_idx]
        n_hit = len(
            {
                pos
                for _, start, length, _ in doc_hits
                for pos in range(start, start + length)
            }
        )
        item_ids = tuple(
            sorted({ITEMS[item_idx][0] for *_, item_idx in doc_hits} - {None})
        )
        n_words = len(plain_words(text))
        expected.append(
            (doc_id, n_words, n_hit, item_ids, 0 < n_hit and n_words <= 20 * n_hit)
        )

    docs = documents(spark, ROWS).withColumn("n_hit", lit("replaced"))
    result = find_contamination(
        docs, documents(spark, ITEMS, ITEM), shard_bytes=shard_bytes
    )
    assert_same_rows(
        collect_results(
            result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        expected,
    )
    assert {row[0] for row in expected if row[-1]} == {1, 3, 4, 7, 8, 905}


def test_merges_hits_into_spans_without_shuffle(spark):
    words = prose(6, 20).split()
    items = [(1, " ".join(words[2:6])), (2, " ".join(words[4:9])), (3, words[15])]
    docs = documents(spark, [(1, " ".join(words))])
    result = find_contamination(docs, documents(spark, items, ITEM))
    assert list(collect_results(result, "hit_spans")) == [(((2, 8), (15, 15)),)]
    assert "Exchange" not in get_query_plan(result)


def test_handles_empty_documents_or_benchmark(spark):
    items = documents(spark, ITEMS, ITEM)
    docs = documents(spark, ROWS[:2])
    assert not collect_results(find_contamination(docs.limit(0), items), "n_hit")
    assert collect_results(
        find_contamination(docs, items.limit(0)), "contaminated"
    ) == {(False,): 2}
