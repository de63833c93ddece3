"""Tests that batched line deduplication over sorted runs matches a single full-corpus pass."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from newsloom.llm.line_dedup import drop_common_lines, drop_seen_lines
from newsloom.llm.sorted_runs import SortedRuns
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    by_id,
    documents,
    lowered,
    prose,
    collect_results,
)
from tests.support import get_query_plan, values


def corpus():
    rng = random.Random(4)
    line_pool = [prose(seed, 6) for seed in range(150)] + [
        "",
        "é" * 19,
        "📰" * 20,
        "É" * 20,
    ]
    weights = [40] + [1] * 149 + [4] * 4
    formatters = [str, str, str.upper, " \t{}\r".format, " {}".format]
    return [
        (doc_id, "\n".join(rng.choice(formatters)(line) for line in lines))
        for doc_id in [None, *rng.sample(range(800), 120)]
        for lines in [rng.choices(line_pool, weights, k=5)]
    ]


def key(line):
    return lowered(line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize(("batches", "min_docs"), [(1, 2), (5, 3)])
def test_keeps_common_lines_only_in_document_with_highest_id(spark, batches, min_docs):
    rows = corpus() + EDGE_CASE_ROWS
    docs_by_line = {}
    for row in rows:
        for line in (row[1] or "").split("\n"):
            docs_by_line.setdefault(key(line), set()).add(row)

    def should_keep(line, row):
        line_docs = docs_by_line[key(line)]
        return (
            len(key(line)) < 20
            or len(line_docs) < min_docs
            or row == max(line_docs, key=by_id)
        )

    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, (doc_id, text))]
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )

    docs = documents(spark, rows).withColumn("n_lines", lit("old"))
    deduplicated = drop_common_lines(docs, min_docs=min_docs, batches=batches)
    assert_same_rows(
        collect_results(deduplicated, "doc_id", "text", "n_lines", "n_dropped"),
        expected,
    )
    assert "Python" not in get_query_plan(deduplicated)


def test_drops_lines_seen_in_earlier_batches(spark, tmp_path):
    old_line = prose("old", 6)
    new_line = prose("new", 6)
    batches = [
        [(5, old_line)],
        [(8, f"{old_line}\n{new_line}\nshort"), (9, f"{new_line}\nshort")],
    ]
    expected = [[(5, old_line)], [(8, "short"), (9, f"{new_line}\nshort")]]
    for batch_id in (0, 1, 1):
        seen_hashes = SortedRuns(spark, str(tmp_path))
        deduplicated = drop_seen_lines(
            documents(spark, batches[batch_id]), batch_id, seen_hashes
        )
        assert_same_rows(
            collect_results(deduplicated, "doc_id", "text"), expected[batch_id]
        )


def make_hashes(spark, start, end):
    return spark.range(start, end).select(
        col("id").cast("string").cast("binary").alias("hash")
    )


def test_compacts_runs_by_level_and_preserves_sort_order(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), fanout=2, buckets=3)
    levels = []
    for batch_id in range(5):
        new_hashes = runs.add(batch_id, make_hashes(spark, 0, 20 * batch_id + 20))
        assert sorted(map(int, values(new_hashes, "hash"))) == [
            *range(20 * batch_id, 20 * batch_id + 20)
        ]
        levels.append([run["level"] for run in runs.runs_after(batch_id)])
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]]

    files = Path(tmp_path, runs.runs_after(4)[0]["folder"]).glob("*.parquet")
    buckets = [pq.read_table(file)["hash"].to_pylist() for file in files]
    assert len(buckets) == 3 and all(bucket == sorted(bucket) for bucket in buckets)
    assert not [
        table for table in spark.catalog.listTables("default") if "_run_" in table.name
    ]
    with pytest.raises(ValueError, match="batch 5 has not been added"):
        runs.add(6, make_hashes(spark, 0, 1))


def test_shuffles_and_sorts_only_incoming_batch(spark, tmp_path, monkeypatch):
    runs = SortedRuns(spark, str(tmp_path), buckets=3)
    plans = []
    original_write = runs._write

    def capture_plan_and_write(df, **kwargs):
        plans.append(get_query_plan(df))
        return original_write(df, **kwargs)

    monkeypatch.setattr(runs, "_write", capture_plan_and_write)
    for batch_id in range(3):
        runs.add(batch_id, make_hashes(spark, 10 * batch_id, 10 * batch_id + 20))
    plan_nodes = ") SortMergeJoin", ") Exchange", ") Sort\n"
    assert [plans[-1].count(node) for node in plan_nodes] == [2, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert not collect_results(drop_common_lines(documents(spark, [])), "text")
