"""Queries that run each corpus operator with production settings on a data directory.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from newsloom.llm.decontamination import find_contamination
from newsloom.llm.documents import (
    ascii_lower,
    count_plain_words,
    in_fold,
    text_or_empty,
)
from newsloom.llm.exact_dedup import find_exact_duplicates
from newsloom.llm.jaccard_join import find_near_duplicates
from newsloom.llm.license_templates import FAMILY_PHRASES, standard_templates
from newsloom.llm.licenses import scan_licenses
from newsloom.llm.line_dedup import drop_common_lines
from newsloom.llm.lm_scoring import load_vocabulary, score_documents
from newsloom.llm.mixing import mix_sources, temperature_weights
from newsloom.llm.quality import classify_quality
from newsloom.llm.site_style import extract_main_text
from newsloom.llm.span_dedup import drop_repeated_spans
from newsloom.sources.datasets import dataset_path

# Default SentencePiece model file, loaded from the TOKENIZER_DIR directory.
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the third held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    digest = sha2(ascii_lower(text_or_empty()), 256)
    groups = find_exact_duplicates(
        _read_texts(spark, data_dir).withColumn("text_sha256", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, temperature_weights(docs))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family match positions, matched labels and best score."""
    docs = _read_texts(spark, data_dir).withColumn(
        "n_words", count_plain_words(text_or_empty())
    )
    spans = col("licenses")
    family_spans = F.filter(
        spans, lambda span: span["label"].isin(*FAMILY_PHRASES.values())
    )
    return scan_licenses(docs, standard_templates(spark)).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans["first_word"]).cast("long").alias("first_word"),
        array_max(family_spans["first_word"]).cast("long").alias("last_word"),
        _listed(family_spans["label"]).alias("base_labels"),
        _listed(spans["label"]).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    components = find_near_duplicates(_read_texts(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each text and count the spans and characters removed."""
    return drop_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("n_removed_spans"),
        "n_removed_chars",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = classify_quality(
        _read_texts(spark, data_dir), training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    return drop_common_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding a seventh of them out of training."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    return score_documents(docs, load_vocabulary(path), training=~col("held_out")).drop(
        "text"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_quality_holdout() -> Column:
    return in_fold(1, 3)


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
