"""Coverage analytics: tag, sentiment, entity and keyword aggregations across articles."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    ln,
    struct,
)

from newsloom.functions.arrays import value_counts
from newsloom.functions.labels import clean_tags
from newsloom.functions.times import utc_day
from newsloom.operators.dictionary import Dictionary
from newsloom.operators.enrichment import KEYWORD_LIMIT, with_content_words
from newsloom.operators.groups import (
    find_skewed_keys,
    salted_join,
    sketch_merge_group,
    top_per_key,
)
from newsloom.operators.parsing import published_since
from newsloom.scratch import materialize
from newsloom.settings import Retention

TRENDING_LIMIT = 20

# A sketch that tracks 10,000 words has a count error below 0.03% of all occurrences. A 0.15%
# threshold therefore includes every word above 0.2% and none below 0.1%.
FREQUENT_SHARE = 0.0015
TRACKED_WORDS = 10_000


def _explode_tags(articles: DataFrame) -> DataFrame:
    return articles.withColumn("tag", explode(clean_tags(col("tags"))))


def tag_usage(articles: DataFrame) -> DataFrame:
    """Return the article count, distinct feed count and latest publication time per tag."""
    return (
        _explode_tags(articles)
        .groupBy("tag")
        .agg(
            count("*").alias("articles"),
            count_distinct("key").alias("feeds"),
            F.max("published").alias("last_published"),
        )
    )


def rising_tags(
    articles: DataFrame,
    as_of: datetime,
    retention: Retention,
    limit: int = TRENDING_LIMIT,
) -> DataFrame:
    """Return the top tags per category by ``lift``, defined as hot_count / (warm_count + 1)."""
    cutoffs = retention.tier_limits(as_of)
    is_hot = published_since(cutoffs["hot"])
    counts = (
        _explode_tags(articles.filter(published_since(cutoffs["warm"])))
        .groupBy("category", "tag")
        .agg(count_if(is_hot).alias("hot_count"), count_if(~is_hot).alias("warm_count"))
        .filter(col("hot_count") > 0)
        .withColumn("lift", col("hot_count") / (col("warm_count") + 1))
    )
    order_by = [desc("lift"), desc("hot_count"), "tag"]
    ranked = top_per_key(counts, ["category"], order_by, limit, "position")
    return ranked.select(
        "category", "position", "tag", "hot_count", "warm_count", "lift"
    )


def _count_sentiment(sentiment: str) -> Column:
    return count_if(col("sentiment") == sentiment).alias(sentiment)


def sentiment_by_day(scored: DataFrame) -> DataFrame:
    """Return article counts by ``sentiment`` and mean score per publication day and category."""
    return scored.groupBy(utc_day(col("published")).alias("day"), "category").agg(
        count("*").alias("articles"),
        *map(_count_sentiment, ("positive", "negative", "neutral")),
        avg("score").alias("mean_score"),
    )


def entity_profiles(enriched: DataFrame) -> DataFrame:
    """Return article, feed and sentiment counts and the publication time range per entity."""
    return (
        enriched.withColumn("entity", explode("entities"))
        .groupBy("entity")
        .agg(
            count("*").alias("articles"),
            count_distinct("key").alias("feeds"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
            *map(_count_sentiment, ("positive", "negative")),
        )
    )


def tfidf_keywords(
    articles: DataFrame, stop_words: Dictionary, limit: int = KEYWORD_LIMIT
) -> DataFrame:
    """Return each article's top content words by TF-IDF ``weight`` within its language.

    The weight is occurrences * ln((N + 1) / n), for a word in n of the language's N articles.
    """
    # The prefix gives a null language a non-null join key that is distinct from the empty string's.
    corpus = concat_ws(":", lit("in"), "language").alias("corpus")
    term_counts = materialize(
        with_content_words(articles, stop_words).select(
            "id", corpus, value_counts(col("content_words")).alias("terms")
        )
    )
    terms = term_counts.select(
        "id", "corpus", inline("terms").alias("keyword", "occurrences")
    )
    terms = terms.withColumn("term", struct("corpus", "keyword"))
    corpus_sizes = materialize(
        term_counts.groupBy("corpus").agg(count("*").alias("articles"))
    )
    doc_freqs = terms.groupBy("term").count().withColumn("corpus", col("term.corpus"))
    term_stats = salted_join(
        doc_freqs,
        corpus_sizes,
        "corpus",
        ["term"],
        find_skewed_keys(corpus_sizes),
        "inner",
    )
    idf = ln((col("articles") + 1) / col("count")).alias("rarity")
    term_idfs = materialize(term_stats.select("term", "count", idf))
    skewed_terms = find_skewed_keys(term_idfs.select("term", "count"))

    occurrences = col("occurrences").cast("long")
    weighted = salted_join(
        terms, term_idfs, "term", ["id"], skewed_terms, "inner"
    ).select(
        "id", "keyword", occurrences, (occurrences * col("rarity")).alias("weight")
    )
    return top_per_key(
        weighted, ["id"], [desc("weight"), "keyword"], limit, "rank"
    ).drop("rank")


def frequent_keywords(articles: DataFrame, stop_words: Dictionary) -> DataFrame:
    """Return each language's most frequent content words with estimated counts and the exact total.

    Each task shuffles one frequent-items sketch per language instead of its full vocabulary.
    """
    sketch = expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})")
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_WORDS})"
    # Upper bound on the number of words that can reach the threshold, even with overestimation.
    candidates = expr(
        f"approx_top_k_estimate({combine_sql}, {2 * int(1 / FREQUENT_SHARE)})"
    )
    return (
        with_content_words(articles, stop_words)
        .select("language", explode_outer("content_words").alias("word"))
        .filter(col("word").isNotNull())
        .groupBy("language", sketch_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy("language")
        .agg(candidates.alias("candidates"), F.sum("total").alias("total"))
        .select(
            "language", inline("candidates").alias("keyword", "occurrences"), "total"
        )
        .filter(col("occurrences") >= FREQUENT_SHARE * col("total"))
    )
