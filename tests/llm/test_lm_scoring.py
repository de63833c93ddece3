"""Tests for LM scoring, checking the forward algorithm against exhaustive segmentation."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from newsloom.llm.lattice import PieceModel, piece_weights
from newsloom.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_results,
    split_on_whitespace,
)
from tests.support import values

WEIGHTS = {
    b" ": 9,
    b"a": 8,
    b"b": 7,
    b" a": 6,
    b"ab": 5,
    b"aba": 4,
    b" abba": 3,
    b"\xc3\xa9": 0.5,
}
ALL_WEIGHTS = {bytes([code]): 0.5 for code in range(256)} | {b"": 0.5} | WEIGHTS
PROBABILITIES = {
    piece: weight / sum(ALL_WEIGHTS.values()) for piece, weight in ALL_WEIGHTS.items()
}
WORDS = [
    "".join(word).encode()
    for size in range(1, 6)
    for word in product("abé", repeat=size)
]


def segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in PROBABILITIES:
            yield from (
                [word[:end], *suffix_pieces]
                for suffix_pieces in segmentations(word[end:])
            )


def chance(pieces):
    return math.prod(PROBABILITIES[piece] for piece in pieces)


def test_word_likelihood_is_sum_over_segmentations():
    expected = [sum(map(chance, segmentations(b" " + word))) for word in WORDS] + [
        PROBABILITIES[b""]
    ]
    assert PieceModel(WEIGHTS).log_likelihoods([*WORDS, b""]) == pytest.approx(
        np.log(expected)
    )


def test_expected_counts_weight_segmentations_by_probability():
    expected = Counter({b"": 3})
    for frequency, word in enumerate(WORDS, 1):
        word_segmentations = list(segmentations(b" " + word))
        word_probability = sum(map(chance, word_segmentations))
        for segmentation in word_segmentations:
            for piece in segmentation:
                expected[piece] += frequency * chance(segmentation) / word_probability
    counts = PieceModel(WEIGHTS).expected_counts(
        [*WORDS, b""], np.r_[1 : len(WORDS) + 1, 3]
    )
    assert sorted(counts[counts > 0]) == pytest.approx(sorted(expected.values()))


def test_long_word_does_not_underflow():
    (log_likelihood,) = PieceModel(WEIGHTS).log_likelihoods([b"b" * 20_000])
    assert log_likelihood == pytest.approx(
        math.log(PROBABILITIES[b" "]) + 20_000 * math.log(PROBABILITIES[b"b"])
    )


def test_interprets_scores_as_log_probabilities_or_ranks():
    assert piece_weights({"▁a": -0.5, "b": -2.0}) == {
        b" a": math.exp(-0.5),
        b"b": math.exp(-2),
    }
    assert piece_weights({"▁": -1e9, "ab": -2.0, "b": -7.0}) == {
        b"ab": 1,
        b"b": 0.5,
        b" ": 1 / 3,
    }


@pytest.mark.parametrize("common_tokens", [1, 500])
def test_document_score_is_sum_of_token_scores(spark, common_tokens):
    rows = [
        (n, f"Abba {prose(n, n, vocabulary=60)}") for n in range(1, 40)
    ] + EDGE_CASE_ROWS
    tokenized_docs = [
        [word.encode() for word in split_on_whitespace(text)] + [b""]
        for _, text in rows
    ]
    train_counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id and doc_id % 4
        for token in tokens
    )
    prior_model = PieceModel(WEIGHTS)
    piece_counts = prior_model.expected_counts(
        list(train_counts), np.array(list(train_counts.values()))
    )
    model = prior_model.blended_with(piece_counts, 0.5)

    docs = documents(spark, rows).withColumn("score", lit("old"))
    scored = score_documents(
        docs, prior_model, col("doc_id") % 4 != 0, 0.5, common_tokens
    )
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    actual = collect_results(scored, "doc_id", "text", *columns)
    assert actual.total() == len(rows)
    actual = {row[:2]: row[2:] for row in actual}
    n_train = train_counts.total()
    for row, tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((train_counts[token] + 1) / (n_train + len(train_counts) + 1))
            for token in tokens
        )
        score = model.log_likelihoods(tokens).sum() / math.log(10)
        n_known = sum(token in train_counts for token in tokens)
        assert actual[row] == pytest.approx(
            (len(tokens), n_known, n_train, base_score, score), rel=1e-9
        )


def test_falls_back_to_vocabulary_without_training_rows(spark):
    docs = documents(spark, [(1, "b")])
    ((base_score, score),) = values(
        score_documents(docs, PieceModel(WEIGHTS), lit(False)), "base_score", "score"
    )
    assert (base_score, score) == pytest.approx(
        (0, math.log10(chance([b" ", b"b", b""])))
    )
    assert not collect_results(
        score_documents(docs.limit(0), PieceModel(WEIGHTS), lit(True)), "score"
    )
