"""Tests for shared helpers: tokenization, folds, bitmap prefiltering and task serialization."""

import subprocess
import sys
import zlib

from pyspark import cloudpickle
from pyspark.sql.functions import col

from newsloom.llm import documents as columns
from newsloom.llm.dom import parse
from newsloom.llm.span_dedup import SpanRule
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    lowered,
    plain_words,
    collect_results,
)
from tests.support import values


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    rows = [
        (1, "".join(map(chr, range(0x80)))),
        (2, "".join(map(chr, range(0x250)))),
        *EDGE_CASE_ROWS,
    ]
    text_col = columns.text_or_empty()
    derived = {
        "lowered": columns.ascii_lower(text_col),
        "words": columns.plain_words(text_col),
        "n_words": columns.count_plain_words(text_col),
    }
    expected = [
        (lowered(text), tuple(plain_words(text)), len(plain_words(text)))
        for _, text in rows
    ]
    assert_same_rows(
        collect_results(documents(spark, rows).withColumns(derived), *derived), expected
    )


def test_folds_use_id_checksum_and_exclude_null_ids(spark):
    docs = documents(spark, [(doc_id, "") for doc_id in [None, *range(-5, 30)]])
    expected = [
        doc_id for doc_id in range(-5, 30) if zlib.crc32(b"%d" % doc_id) % 3 != 1
    ]
    assert values(docs.filter(~columns.in_fold(1, 3)), "doc_id") == [None, *expected]


def test_undersized_bitmap_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(1000)])
    target_keys = docs.filter(col("doc_id") < 50).select(columns.document_key())
    assert values(columns.prefilter_documents(docs, target_keys), "doc_id") == list(
        range(50)
    )
    monkeypatch.setattr(columns, "_BITMAP_WORDS", 2)
    candidates = values(columns.prefilter_documents(docs, target_keys), "doc_id")
    assert (
        candidates[:50] == list(range(50))
        and 50 < len(set(candidates)) == len(candidates) < 1000
    )


def test_pickled_task_code_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['newsloom'] = None;"
        "parse, rule = pickle.load(sys.stdin.buffer);"
        "print(len(rule.spans(parse('<p>One. Two.').blocks[0][1])))"
    )
    pickled = cloudpickle.dumps((parse, SpanRule(1, 1, 1)))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled) == b"2\n"
    )
