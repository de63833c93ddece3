"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from newsloom.llm.decontamination import find_contamination
from newsloom.llm.documents import is_blank, apply_preserving_schema
from newsloom.llm.jaccard_join import drop_near_duplicates
from newsloom.llm.line_dedup import drop_common_lines
from newsloom.llm.mixing import mix_sources, temperature_weights
from newsloom.llm.quality import classify_quality
from newsloom.llm.queries import read_table, training_labels
from newsloom.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is treated as empty, and identical texts get the same result regardless of id.
    """
    labels = training_labels(spark, sf_dir)
    return apply_preserving_schema(
        docs, lambda df: classify_quality(df, labels).filter("accepted")
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping them in the one with the largest id.

    Documents reduced to whitespace are dropped, while texts that were already null or empty are
    kept. Duplicate rows get the same result, and ``n_chars`` is recomputed.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return drop_common_lines(df).filter((col("n_dropped") == 0) | ~is_blank())

    return apply_preserving_schema(docs, deduplicate_lines).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents without words are not clustered, and one copy of each is kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the text overlaps with the benchmark.

    Each row is evaluated on its own text. Null and empty texts are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_schema(
        docs, lambda df: find_contamination(df, benchmark).filter(~col("contaminated"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null is treated as a separate source. The columns of ``mix_sources`` are added or replaced.
    """
    return mix_sources(docs, temperature_weights(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_common_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
