"""Tests that each pipeline stage removes exactly the bad data injected for that stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from newsloom.schemas import INT, LONG, STRING, record
from newsloom.scratch import materialize
from newsloom.sources.datasets import dataset_path
from tests.llm.corpus import (
    DOCUMENT,
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    prose,
    collect_results,
)
from tests.support import make_arrow_table, values

STORED_DOCUMENT = record(DOCUMENT, lang=STRING, source=STRING, n_chars=LONG)
FOOTER = prose("footer", 8)
PASSAGE = prose("benchmark", 30)

CLEAN_DOCS = {doc_id: prose(doc_id, 60 + doc_id) for doc_id in range(100)}
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, doc_id - 40).replace(" ", "### ")
    for doc_id in range(100, 140)
}
INJECTED_DOCS = {
    **{doc_id: f"{prose(doc_id, 80)}\n{FOOTER}" for doc_id in (200, 201, 202)},
    **dict.fromkeys((203, 204, 205), prose("three copies", 80)),
    206: CLEAN_DOCS[1],
    207: f"{CLEAN_DOCS[2]} And more.",
    208: f"{prose(208, 80)} {PASSAGE}",
}
TEXTS = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS


def stored(rows):
    sources = ["web", "web", "books", None]
    return [
        (doc_id, text, None, sources[(doc_id or 0) % 4], None) for doc_id, text in rows
    ]


def write_input_tables(input_dir, doc_rows):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    for name, schema, rows in [
        ("documents", STORED_DOCUMENT, stored(doc_rows)),
        ("labels", record(doc_id=LONG, quality=INT), labels),
        ("benchmark", record(item_id=LONG, text=STRING), [(1, PASSAGE)]),
    ]:
        table = make_arrow_table((dict(zip(schema.names, row)) for row in rows), schema)
        pq.write_table(table, dataset_path(input_dir, name))
    return str(input_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, [])
    conflicting_columns = ["score", "accepted", "n_dropped", "copies", "contaminated"]
    docs = documents(spark, stored([*TEXTS.items(), *EDGE_CASE_ROWS]), STORED_DOCUMENT)
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, lit("own")))
    input_columns = docs.columns
    snapshots = [collect_results(docs, "doc_id", "text")]
    dropped_ids = {}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.columns == input_columns
        snapshots.append(collect_results(docs, "doc_id", "text"))
        dropped_ids[name] = {row[0] for row in snapshots[-2]} - {
            row[0] for row in snapshots[-1]
        }

    assert (
        dropped_ids.pop("quality_classifier") & TEXTS.keys() == LOW_QUALITY_DOCS.keys()
    )
    assert dropped_ids == {
        "line_dedup": {203, 204},
        "jaccard_join": {206, 207},
        "decontamination": {208},
    }
    assert {(200, prose(200, 80)), (202, TEXTS[202]), *CLEAN_DOCS.items()} <= snapshots[
        -1
    ].keys()
    assert set(snapshots[-1].values()) == {1}
    assert set(values(docs, *conflicting_columns)) == {("own",) * 5}
    assert docs.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()

    mixed = collect_results(mix_stage(spark, docs, input_dir), "doc_id", "text")
    assert mixed.keys() <= snapshots[-1].keys() and max(mixed.values()) > 1
    assert mixed.total() == pytest.approx(snapshots[-1].total(), rel=0.3)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_input_tables(tmp_path, []))
    assert mixed.columns[: len(STORED_DOCUMENT)] == STORED_DOCUMENT.names
    assert_same_rows(values(mixed, "doc_id", "copy"), [])
