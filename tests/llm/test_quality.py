"""Tests for learning a quality ranking from pairwise preferences and thresholding it at a quantile."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newsloom.llm.quality import (
    classify_quality,
    fit_ranking,
    preferences_from_labels,
    quantile_threshold,
    text_features,
)
from newsloom.schemas import DOUBLE, INT, LONG, record
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, collect_results
from tests.support import values

LABEL_SCHEMA = record(doc_id=LONG, quality=INT)


def make_corrupted_text(doc_id):
    """Generate synthetic, deliberately corrupted text."""
    words = prose(doc_id, 40 + doc_id % 200).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * 30)),
    )
    return variants[doc_id % 3]


def is_high_quality(doc_id):
    return doc_id % 5 > 0


ROWS = [
    (n, prose(n, 40 + n % 200) if is_high_quality(n) else make_corrupted_text(n))
    for n in range(400)
]
LABELS = [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(200)]


def test_classifies_unlabelled_documents_despite_noisy_labels(spark):
    noisy_labels = [
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (12345, 0),
        (201, 0),
        (205, 1),
    ]
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS).withColumn("score", lit("old"))
    classified_df = classify_quality(
        docs_df, documents(spark, LABELS + noisy_labels, LABEL_SCHEMA)
    )
    actual = collect_results(classified_df, "doc_id", "text", "score", "accepted")

    assert Counter(row[:2] for row in actual.elements()) == Counter(
        ROWS + EDGE_CASE_ROWS
    )
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.5) for *_, score, accepted in actual
    )
    predictions = {doc_id: accepted for doc_id, *_, accepted in actual}
    assert all(
        predictions[doc_id] == is_high_quality(doc_id) for doc_id in range(200, 400)
    )
    assert len({score for _, text, score, _ in actual if not text}) == 1


def test_ranking_scores_correlate_with_graded_preferences(spark):
    rng = random.Random(5)
    texts = [prose(doc_id, 100).replace(" ", " ### ", doc_id) for doc_id in range(60)]
    pairs = [
        sorted(rng.sample(range(60), 2), reverse=rng.random() < 0.1) for _ in range(900)
    ]
    preferences_df = documents(spark, pairs, record(winner=LONG, loser=LONG))
    weights = fit_ranking(
        documents(spark, enumerate(texts)), preferences_df, max_pairs=600
    )
    assert np.corrcoef(text_features(pa.array(texts)) @ weights, range(60))[0, 1] < -0.9


def test_preferences_pair_high_with_low_quality_up_to_max_pairs(spark):
    pairs = values(
        preferences_from_labels(documents(spark, LABELS, LABEL_SCHEMA), 100),
        "winner",
        "loser",
    )
    assert 50 < len(pairs) <= 100
    assert all(
        is_high_quality(winner) and not is_high_quality(loser)
        for winner, loser in pairs
    )


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.25, 25), (0.6, 50), (1, 100)]
)
def test_quantile_threshold_is_exact_and_does_not_split_ties(spark, share, rejected):
    scores = [min(doc_id, 50) / 7 - 3 for doc_id in range(100)]
    scores_df = documents(spark, enumerate(scores), record(doc_id=LONG, merit=DOUBLE))
    threshold = quantile_threshold(scores_df, documents(spark, [], LABEL_SCHEMA), share)
    assert sum(score < threshold for score in scores) == rejected


@pytest.mark.parametrize(
    "texts", [[""], ["one"], ["one two"], ["", "a a", "a", "a a a a"]]
)
def test_features_are_independent_of_other_texts_in_batch(texts):
    expected = [text_features(pa.array([text]))[0].tolist() for text in texts]
    assert text_features(pa.array(texts)).tolist() == expected


def test_empty_labels_accept_all_and_empty_documents_return_no_rows(spark):
    docs_df = documents(spark, ROWS[:10])
    labels_df = documents(spark, LABELS, LABEL_SCHEMA)
    assert collect_results(
        classify_quality(docs_df, labels_df.limit(0)), "accepted"
    ) == {(True,): 10}
    assert not collect_results(
        classify_quality(docs_df.limit(0), labels_df), "accepted"
    )
