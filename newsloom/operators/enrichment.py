"""Rule-based enrichment: entities, sentiment, topics, keywords and readability.

Each transform takes a DataFrame with ``title`` and ``description`` and adds columns, preserving
the row count. The text is tokenized once, regardless of how many transforms are applied.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, length, lit, size, transform, when

from newsloom.functions import text
from newsloom.functions.arrays import most_frequent
from newsloom.operators.dictionary import MAX_INLINE_ENTRIES, Dictionary
from newsloom.schemas import ENRICHMENT, conform_to_schema, record
from newsloom.settings import Enrichment
from newsloom.sources.datasets import read_dataset

KEYWORD_LIMIT = 5
KEYWORD_MIN_LENGTH = 4
TOPIC_MIN_HITS = 3


class WordLists:
    """Sentiment, topic and stop word dictionaries, loaded lazily from a data folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        self._spark = spark
        self._folder = folder
        self._max_inline = max_inline

    def _read(self, name: str, label: str | None = None) -> Dictionary:
        if self._folder is None:
            raise ValueError(
                f"set enrichment.dictionaries to the folder that holds {name}"
            )
        return Dictionary(
            read_dataset(self._spark, self._folder, name), label, self._max_inline
        )

    @cached_property
    def lexicon(self) -> Dictionary:
        return self._read("sentiment_lexicon", "weight")

    @cached_property
    def topic_terms(self) -> Dictionary:
        return self._read("topic_terms", "topic")

    @cached_property
    def stop_words(self) -> Dictionary:
        return self._read("stop_words")


def with_tokens(articles: DataFrame) -> DataFrame:
    """Add a ``tokens`` column if it does not already exist."""
    if "tokens" in articles.columns:
        return articles
    return articles.withColumn("tokens", text.tokenize(text.article_text()))


def with_content_words(articles: DataFrame, stop_words: Dictionary) -> DataFrame:
    """Add ``content_words``: the tokens left after removing short words and stop words."""
    if "tokens" in articles.columns:
        candidates = F.filter(
            "tokens", lambda token: length(token) >= KEYWORD_MIN_LENGTH
        )
    else:
        candidates = text.tokenize(text.article_text(), KEYWORD_MIN_LENGTH)
    return stop_words.remove_from(
        articles.withColumn("content_words", candidates), "content_words"
    )


def with_keywords(
    articles: DataFrame, stop_words: Dictionary, limit: int = KEYWORD_LIMIT
) -> DataFrame:
    """Add ``keywords``: the most frequent content words, with ties broken by code point order."""
    keywords = most_frequent(col("content_words"), limit)
    return with_content_words(articles, stop_words).withColumn("keywords", keywords)


def with_sentiment(articles: DataFrame, lexicon: Dictionary) -> DataFrame:
    """Add ``hits`` (lexicon matches), ``score`` (sum of weights) and ``sentiment`` (its sign)."""
    totals = {
        "hits": _array_sum(col("by_weight.hits")),
        "score": _array_sum(
            transform("by_weight", lambda entry: entry["label"] * entry["hits"])
        ),
    }
    score = col("score")
    sentiment = (
        when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )
    return (
        lexicon.with_hits(with_tokens(articles), "tokens", into="by_weight")
        .withColumns(totals)
        .withColumn("sentiment", sentiment)
        .drop("by_weight")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def with_topics(
    articles: DataFrame, topic_terms: Dictionary, min_hits: int = TOPIC_MIN_HITS
) -> DataFrame:
    """Add ``topics``: a sorted array of the topics with at least ``min_hits`` matching tokens."""
    topic_hits = topic_terms.with_hits(with_tokens(articles), "tokens", into="topics")
    matched_topics = F.filter("topics", lambda entry: entry["hits"] >= min_hits)
    return topic_hits.withColumn("topics", matched_topics["label"])


def with_entities(articles: DataFrame) -> DataFrame:
    """Add ``entities``: distinct sequences of capitalised words (a heuristic, not an NER model)."""
    return articles.withColumn("entities", text.named_entities(text.article_text()))


def with_readability(articles: DataFrame) -> DataFrame:
    """Add the counts of ``letters``, ``words`` and ``sentences``, and ``readability_score``."""
    counts = {
        "letters": text.letter_count(col("tokens")),
        "words": size("tokens").cast("long"),
        "sentences": text.sentence_count(text.article_text()),
    }
    score = text.readability_index(*map(col, counts))
    return (
        with_tokens(articles).withColumns(counts).withColumn("readability_score", score)
    )


def enrich(articles: DataFrame, word_lists: WordLists, config: Enrichment) -> DataFrame:
    """Add the five enrichment columns; those disabled in ``config`` are null."""
    enriched = with_readability(articles)
    if config.entities:
        enriched = with_entities(enriched)
    if config.keywords:
        enriched = with_keywords(enriched, word_lists.stop_words)
    if config.sentiment:
        enriched = with_sentiment(enriched, word_lists.lexicon)
    if config.topics:
        enriched = with_topics(enriched, word_lists.topic_terms)
    return conform_to_schema(enriched, record(articles.schema, ENRICHMENT))
