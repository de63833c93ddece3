"""News coverage queries: tags, sentiment, keywords, entities and story threads."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import centrality, coverage, linking
from newsloom.operators.enrichment import WordLists, with_entities, with_sentiment
from newsloom.operators.versions import get_current_articles
from newsloom.plans.common import (
    CLOCK,
    RETENTION,
    read_current_articles,
    read_repartitioned_history,
)
from newsloom.sources.datasets import read_dataset


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current articles and feeds that use each tag."""
    return coverage.tag_usage(
        read_current_articles(spark, data_dir, "key", "published", "tags")
    )


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top tags by usage lift in the hot window over the warm window."""
    articles = read_current_articles(spark, data_dir, "category", "published", "tags")
    return coverage.rising_tags(articles, CLOCK, RETENTION)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of current articles by publication day and category."""
    scored = with_sentiment(
        read_repartitioned_history(spark, data_dir), WordLists(spark, data_dir).lexicon
    )
    return coverage.sentiment_by_day(
        get_current_articles(scored, "published", "category", "score", "sentiment")
    )


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current articles per entity: article and feed counts, date range and sentiment."""
    scored = with_sentiment(
        read_repartitioned_history(spark, data_dir), WordLists(spark, data_dir).lexicon
    )
    return coverage.entity_profiles(
        get_current_articles(
            with_entities(scored), "key", "published", "sentiment", "entities"
        )
    )


def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current article's top five keywords by TF-IDF within its language."""
    articles = read_current_articles(
        spark, data_dir, "title", "description", "language"
    )
    return coverage.tfidf_keywords(articles, WordLists(spark, data_dir).stop_words)


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: the most frequent content words per language in all history."""
    history = read_repartitioned_history(spark, data_dir)
    return coverage.frequent_keywords(history, WordLists(spark, data_dir).stop_words)


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the co-occurrence graph of the current articles."""
    history_with_entities = with_entities(read_repartitioned_history(spark, data_dir))
    return centrality.compute_entity_pagerank(
        get_current_articles(history_with_entities, "entities")
    )


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the hot table's articles into story threads by shared entities."""
    return linking.story_threads(read_dataset(spark, data_dir, "hot_articles"))


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of the same article across id changes, url changes and the legacy store."""
    history, legacy = (
        read_dataset(spark, data_dir, name).select("id", "url")
        for name in ("article_history", "legacy_articles")
    )
    return linking.identity_groups(history.unionByName(legacy))
