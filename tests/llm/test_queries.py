"""Tests for the built-in corpus queries against the sample tables."""

import html
import re
import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, expr

from newsloom.llm import queries, queries_sql
from newsloom.sources.datasets import dataset_path
from tests.llm.corpus import split_on_whitespace
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), [str], int
        )
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        yield connection


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.license_scan, queries_sql.LICENSE_FAMILIES),
        (queries.near_copy_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.common_lines, queries_sql.COMMON_LINES),
        (queries.lattice_scores, queries_sql.TOKEN_BASELINE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, database, query, sql):
    expected = database.sql(sql).to_arrow_table()
    actual = query(spark, data_dir).toArrow().select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_held_out_quality_labels_are_predicted(spark, data_dir):
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall_df = labelled_df.groupBy("quality").agg(
        avg(expr("int(predicted = quality)")).alias("of")
    )
    assert min(values(recall_df, "of")) >= 0.95


def test_page_texts_match_article_element_blocks(spark, data_dir, database):
    expected = {}
    for page_id, page_html in database.sql(
        "SELECT page_id, html FROM pages"
    ).fetchall():
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        blocks = (html.unescape(re.sub("<[^>]*>", "", part)).split() for part in parts)
        expected[page_id] = "\n\n".join(" ".join(words) for words in blocks if words)
    assert (
        dict(values(queries.page_texts(spark, data_dir), "page_id", "text")) == expected
    )


def test_removes_long_duplicate_spans_and_preserves_unique_texts(
    spark, data_dir, database
):
    original_rows = database.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()

    def find_repeated_ngrams(n):
        """Return (first doc_id, repeating doc_id) pairs for repeated word n-grams."""
        first_seen = {}
        return {
            (first[0], doc_id)
            for doc_id, words in (
                (doc_id, split_on_whitespace(text.lower()))
                for doc_id, text in original_rows
            )
            for start in range(len(words) - n + 1)
            for first in [
                first_seen.setdefault(
                    hash(tuple(words[start : start + n])), (doc_id, start)
                )
            ]
            if first != (doc_id, start)
        }

    deduplicated_rows = values(
        queries.repeated_spans(spark, data_dir), "doc_id", "text"
    )
    changed_ids = {doc_id for doc_id, _ in set(deduplicated_rows) - set(original_rows)}
    assert (
        set()
        < {
            later_id
            for first_id, later_id in find_repeated_ngrams(51)
            if first_id < later_id
        }
        <= changed_ids
    )
    assert changed_ids <= {later_id for _, later_id in find_repeated_ngrams(15)}
