"""Tests for source mixing: target proportions, Poisson sampling and reproducibility."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, xxhash64

from newsloom.llm import mixing
from newsloom.llm.mixing import mix_sources, temperature_weights
from newsloom.schemas import DOUBLE, STRING, record
from tests.llm.corpus import (
    DOCUMENT,
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    collect_results,
)
from tests.support import collect_records, values

DOCUMENT_WITH_SOURCE = record(DOCUMENT, source=STRING)
WEIGHT = record(source=STRING, weight=DOUBLE)
SOURCES = (
    ["web"] * 1500
    + ["books"] * 200
    + [None] * 97
    + ["rare"] * 1
    + ["spam", "unlisted"] * 101
)
ROWS = [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(SOURCES)]
WEIGHTS = [
    ("web", 1.0),
    ("web", 2.0),
    ("books", 2.0),
    (None, 1.0),
    ("rare", 4.0),
    ("spam", 0.0),
    ("spam", math.nan),
    ("spam", None),
    ("absent", 9.0),
]
SAMPLING_RATES = {"web": 0.4, "books": 2.0, None: 200 / 97, "rare": 800.0}


def poisson_quantile(rate, probability):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.mark.parametrize("broadcast_entries", [mixing.BROADCAST_ENTRIES, 0])
def test_copy_counts_match_poisson_quantiles_of_row_hashes(
    spark, many_tasks, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(mixing, "BROADCAST_ENTRIES", broadcast_entries)
    docs = documents(spark, ROWS, DOCUMENT_WITH_SOURCE)
    hashes = dict(values(docs, "doc_id", xxhash64(lit(7), "doc_id", "text")))
    expected = [
        (doc_id, copy_idx)
        for doc_id, _, source in ROWS
        if source in SAMPLING_RATES
        for copy_idx in range(
            poisson_quantile(SAMPLING_RATES[source], hashes[doc_id] % 2**64 / 2**64)
        )
    ]
    mixed = mix_sources(docs, documents(spark, WEIGHTS, WEIGHT), seed=7)
    assert_same_rows(collect_results(mixed, "doc_id", "copy"), expected)


def test_mix_is_deterministic_and_each_slice_has_target_proportions(spark, many_tasks):
    docs = documents(spark, ROWS, DOCUMENT_WITH_SOURCE)
    weights = documents(spark, WEIGHTS, WEIGHT)
    mixed = collect_records(
        mix_sources(docs, weights, epochs=4).select("doc_id", "copy", "source")
    )
    assert len(mixed) == pytest.approx(8000, rel=0.04)
    for start in range(0, 7000, 1000):
        counts = Counter(row["source"] for row in mixed[start : start + 1000])
        assert counts == pytest.approx(
            {"web": 300, "books": 200, None: 100, "rare": 400}, abs=60
        )

    repartitioned_mix = mix_sources(docs.repartition(5), weights, epochs=4)
    assert (
        collect_records(repartitioned_mix.select("doc_id", "copy", "source")) == mixed
    )


def test_supports_weighting_by_text_length(spark):
    rows = [(n, "x" * size, f"of {size}") for n in range(50) for size in (0, 10, 30)]
    docs = documents(spark, rows, DOCUMENT_WITH_SOURCE)
    size_col = length("text")
    mixed = mix_sources(docs, temperature_weights(docs, 0, size_col), size=size_col)
    assert set(values(mixed, "source", F.round("rate", 3))) == {
        ("of 10", 2.0),
        ("of 30", 0.667),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], DOCUMENT_WITH_SOURCE
    )
    docs = docs.withColumns(
        dict.fromkeys(["rate", "copies", "copy", "shuffle_key"], lit("old"))
    )
    sampled = collect_results(
        mix_sources(docs, temperature_weights(docs), 12), "doc_id", "text", "copies"
    )
    assert_same_rows(
        {row[:2]: count / row[2] for row, count in sampled.items()}, EDGE_CASE_ROWS
    )
    assert not collect_results(
        mix_sources(docs.limit(0), temperature_weights(docs)), "copy"
    )
