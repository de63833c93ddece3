"""Tests that span deduplication removes repeated sentence spans, keeping first occurrences and other text."""

import random
import textwrap

from pyspark.sql.functions import lit

from newsloom.llm.span_dedup import SpanRule, drop_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    prose,
    collect_results,
)


def make_sentence(seed, num_words):
    return prose(seed, num_words).replace(".", "") + "."


def test_deduplication_matches_sequential_reference(spark, many_tasks):
    rng = random.Random(2)
    pool = [make_sentence(seed, 3) for seed in range(7)]
    corpus = [
        rng.choices(pool, [9, 3, 1, 1, 1, 1, 1], k=rng.randrange(14))
        for _ in range(150)
    ]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices |= (
                {start, start + 1, start + 2} if span in seen else set()
            )
            seen.add(span)
        retained_sentences = [
            text
            for index, text in enumerate(sentences)
            if index not in duplicate_indices
        ]
        expected.append((doc_id, " ".join(retained_sentences)))

    rows = [(doc_id, " ".join(sentences)) for doc_id, sentences in enumerate(corpus)]
    deduplicated_df = drop_repeated_spans(
        documents(spark, rows[::-1]), SpanRule(min_words=1)
    )
    assert_same_rows(collect_results(deduplicated_df, "doc_id", "text"), expected)


def test_removes_duplicate_passages_but_keeps_short_repeats(spark):
    passage = " ".join(make_sentence(f"passage {n}", 11) for n in range(5))
    long_sentence = make_sentence("run on", 55)
    short_sentences = "Yes. No. Maybe so. Thank you."
    cjk_text = "".join(
        chr(0x4E00 + offset) + "。" * (offset % 30 == 29) for offset in range(120)
    )
    unique = [make_sentence(f"own {n}", 12) for n in range(8)]
    cases = [
        (
            1,
            f"{unique[0]} {passage} {unique[1]} {long_sentence} {short_sentences}\n{cjk_text}",
            None,
        ),
        (
            2,
            f"{unique[2]} {passage.upper().replace(' ', '  ')}\n{unique[3]}",
            f"{unique[2]}\n{unique[3]}",
        ),
        (3, f"{long_sentence} {unique[4]} {passage}", unique[4]),
        (4, f"{unique[5]} {short_sentences} {unique[6]}", None),
        (5, passage, ""),
        (6, f"{unique[7]} {cjk_text}", unique[7]),
    ]
    docs_df = documents(spark, [case[:2] for case in cases] + EDGE_CASE_ROWS)
    deduplicated_df = drop_repeated_spans(docs_df.withColumn("removed", lit("old")))
    actual = collect_results(
        deduplicated_df, "doc_id", "text", "removed", "n_removed_chars"
    )
    expected = [
        (doc_id, text if remaining is None else remaining)
        for doc_id, text, remaining in cases
    ]
    assert_same_rows([row[:2] for row in actual.elements()], expected + EDGE_CASE_ROWS)

    text = cases[2][1]
    removed_spans = (0, len(long_sentence) + 1), (len(text) - len(passage), len(text))
    assert (
        3,
        unique[4],
        removed_spans,
        len(long_sentence) + 1 + len(passage),
    ) in actual


def test_detects_duplicates_regardless_of_line_wrapping(spark):
    passage = " ".join(make_sentence(f"passage {n}", 14) for n in range(5))
    unique = [make_sentence(f"own {n}", 12) for n in range(3)]
    wrapped = [passage, textwrap.fill(passage, 53), textwrap.fill(passage, 71)]
    rows = [(n, f"\n {unique[n]} {text}") for n, text in enumerate(wrapped)]
    deduplicated_df = drop_repeated_spans(documents(spark, rows))
    expected = [rows[0], (1, f"\n {unique[1]}"), (2, f"\n {unique[2]}")]
    assert_same_rows(collect_results(deduplicated_df, "doc_id", "text"), expected)


def test_deduplicates_long_unpunctuated_passages_and_preserves_surrounding_text(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}x{index}" for index in range(count))

    rows, duplicate_bounds = [], {}
    for first_id in range(0, 200, 2):
        passage = make_words(f"shared{first_id}", 51)
        for doc_id in (first_id, first_id + 1):
            before = make_words(f"a{doc_id}", 1 + doc_id % 17)
            after = make_words(f"z{doc_id}", doc_id % 19)
            rows.append((doc_id, f"{before} {passage} {after}"))
        duplicate_bounds[doc_id] = len(before), len(before) + len(passage) + 2

    actual = collect_results(
        drop_repeated_spans(documents(spark, rows)), "doc_id", "text", "removed"
    )
    assert actual.total() == len(rows)
    for doc_id, text, removed_spans in actual:
        original = rows[doc_id][1]
        if doc_id in duplicate_bounds:
            [(start, end)], (min_start, max_end) = (
                removed_spans,
                duplicate_bounds[doc_id],
            )
            assert min_start <= start and end <= max_end
            assert len(original.split()) - len(text.split()) >= 20
        else:
            assert text == original


def test_merges_nested_spans_into_one_removed_range(spark):
    long_sentence = make_sentence("run on", 300)
    rows = [
        (1, long_sentence),
        (2, " ".join(long_sentence.split()[100:160])),
        (3, long_sentence),
    ]
    actual = collect_results(
        drop_repeated_spans(documents(spark, rows)), "doc_id", "text", "removed"
    )
    assert {(1, long_sentence, ()), (3, "", ((0, len(long_sentence)),))} < set(actual)


def test_empty_input_returns_no_rows(spark):
    assert not collect_results(drop_repeated_spans(documents(spark, [])), "text")
