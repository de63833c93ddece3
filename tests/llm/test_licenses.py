"""Tests for diagonal-voting license detection on exact phrases and edited notices."""

import random

import pytest
from pyspark.sql.functions import lit

from newsloom.llm import licenses
from newsloom.llm.license_templates import NOTICES, standard_templates
from newsloom.llm.licenses import scan_licenses
from newsloom.schemas import DOUBLE, STRING, record
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    plain_words,
    prose,
    collect_results,
)
from tests.support import get_query_plan

TEMPLATE = record(label=STRING, text=STRING, min_score=DOUBLE)


@pytest.mark.parametrize("broadcast_words", [licenses.BROADCAST_WORDS, 0])
def test_finds_all_exact_template_matches(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(licenses, "BROADCAST_WORDS", broadcast_words)
    phrases = ["École", "a B", "a a a", "a b c", "a b a b", "a b c a b c a"]
    templates = [(phrase, phrase, 1.0) for phrase in phrases]
    templates += [
        ("a B", "a, b", None),
        ("none", ".", 1.0),
        ("null", None, 1.0),
        (None, "a", 1.0),
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "A-", "b ", "b\n", "c. "], k=150)))
        for n in range(20)
    ]
    rows += [
        (20, "a b"),
        (20, "a b"),
        (21, "École ÉCOLE école"),
        (22, "a b c " * 3),
        *EDGE_CASE_ROWS,
    ]

    def find_expected_spans(words):
        return sorted(
            (start, start + len(phrase_words) - 1, phrase, 1.0)
            for phrase, phrase_words in zip(phrases, map(plain_words, phrases))
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        )

    docs = documents(spark, rows).withColumn("licenses", lit("old"))
    result = scan_licenses(docs, documents(spark, templates, TEMPLATE))
    expected = [
        (doc_id, tuple(find_expected_spans(plain_words(text)))) for doc_id, text in rows
    ]
    assert_same_rows(collect_results(result, "doc_id", "licenses"), expected)


def test_matches_edited_notices_but_not_scattered_words(spark):
    notice = plain_words(NOTICES["mit"])
    length, filler = len(notice), prose(1, 10).split()
    chunks = [notice[start : start + 3] for start in range(0, length, 3)]
    words_by_id = {
        1: filler + notice + notice,
        2: filler
        + notice[:15]
        + ["and", "also", "now"]
        + notice[15:30]
        + notice[32:]
        + filler,
        3: notice[: length // 2],
        4: [word for chunk in chunks for word in chunk + filler[:4]],
        5: [word for chunk in reversed(chunks) for word in chunk],
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    result = scan_licenses(docs, standard_templates(spark))
    assert dict(list(collect_results(result, "doc_id", "licenses"))) == {
        1: ((10, 9 + length, "mit", 1.0), (10 + length, 9 + 2 * length, "mit", 1.0)),
        2: ((10, 10 + length, "mit", (length - 2) / (length + 1)),),
        3: (),
        4: (),
        5: (),
    }
    assert "Python" not in get_query_plan(result)


def test_handles_empty_documents_or_templates(spark):
    docs = documents(spark, [(1, "CC BY")])
    templates = standard_templates(spark)
    assert not collect_results(scan_licenses(docs.limit(0), templates), "licenses")
    assert list(
        collect_results(scan_licenses(docs, templates.limit(0)), "licenses")
    ) == [((),)]
