"""Enrichment queries over stored messages. Replayed rows are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.functions.labels import normalized_category
from newsloom.jobs.publishing import enrich_new_articles
from newsloom.operators import enrichment
from newsloom.operators.enrichment import WordLists
from newsloom.operators.versions import stored_messages
from newsloom.plans.common import read_repartitioned_history, create_scratch_warehouse
from newsloom.schemas import ENRICHMENT
from newsloom.settings import Enrichment
from newsloom.sources.datasets import read_dataset


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw category alongside its normalized category."""
    stored = stored_messages(
        read_dataset(spark, data_dir, "article_history"), "category"
    )
    return stored.withColumn(
        "normalized_category", normalized_category(col("category"))
    )


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most frequent content words from each message."""
    stop_words = WordLists(spark, data_dir).stop_words
    enriched = enrichment.with_keywords(
        read_repartitioned_history(spark, data_dir), stop_words
    )
    return stored_messages(enriched, "keywords")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message's sentiment using the weighted lexicon."""
    lexicon = WordLists(spark, data_dir).lexicon
    scored = enrichment.with_sentiment(
        read_repartitioned_history(spark, data_dir), lexicon
    )
    return stored_messages(scored, "hits", "score", "sentiment")


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message the topics whose terms occur at least three times in its text."""
    topic_terms = WordLists(spark, data_dir).topic_terms
    enriched = enrichment.with_topics(
        read_repartitioned_history(spark, data_dir), topic_terms
    )
    return stored_messages(enriched, "topics")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's named entities, matched as sequences of capitalized words."""
    return stored_messages(
        enrichment.with_entities(read_repartitioned_history(spark, data_dir)),
        "entities",
    )


def readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's Automated Readability Index and letter, word and sentence counts."""
    scored = enrichment.with_readability(read_repartitioned_history(spark, data_dir))
    return stored_messages(scored, "letters", "words", "sentences", "readability_score")


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all stored articles, write them to a table and return the enrichment columns."""
    table = create_scratch_warehouse(spark).enriched()
    settings = Enrichment(dictionaries=data_dir)
    enrich_new_articles(
        read_dataset(spark, data_dir, "article_history"), table, settings
    )
    return table.read().select("ingest_seq", "id", *ENRICHMENT.names)
