"""Unsupervised topic modelling that needs no topic dictionary.

Articles are clustered by spherical k-means on hashed TF-IDF (Dhillon and Modha, 2001), which suits
short texts. The model is then built from the unhashed words: a table with each word's weight in
every topic whose articles contain it.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    ln,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from newsloom.functions.arrays import evaluate_once
from newsloom.functions.text import ENTITY_PATTERN, article_text, tokenize
from newsloom.learning.weights import WordWeights
from newsloom.operators.dictionary import Dictionary
from newsloom.operators.enrichment import KEYWORD_MIN_LENGTH
from newsloom.operators.groups import top_per_key
from newsloom.scratch import cached, checkpoint_rows, materialize

TOP_WORDS = 48
LEADING_WORDS = 10

# Size of the hashed feature space used for clustering.
DIMENSIONS = 2**15

# Weights are fixed-point integers (billionths), so their sum doesn't depend on row order.
_WEIGHT_UNITS = 1_000_000_000

_MARKUP = r"<[^<>]*>|&\w+;"


class TopicModel:
    """A topic model saved by :func:`discover_topics`."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._topics = spark.read.parquet(f"{model_path}/topics")
        # Safe to collect: at most one row per requested topic.
        self._leading_words = dict(
            self._topics.select("topic", "leading_words").collect()
        )
        self._numbers = range(max(self._leading_words, default=0) + 1)
        dense_weights = evaluate_once(
            map_from_entries("weights"),
            lambda by_topic: array(*[by_topic[n] for n in self._numbers]),
        )
        words = spark.read.parquet(f"{model_path}/words").withColumn(
            "weights", dense_weights
        )
        self._weights = WordWeights(words, len(self._numbers))

    def assign(self, articles: DataFrame) -> DataFrame:
        """Return each ``id``'s topics ranked by ``position``, with ``share`` and ``leading_words``.

        Includes every topic with at least half the best score. An article with no in-vocabulary
        words gets one row with a null topic.
        """
        return self.assign_from_words(articles.select("id", _words()))

    def assign_from_words(self, documents: DataFrame) -> DataFrame:
        total = aggregate(
            "fits.fit", lit(0).cast("long"), lambda acc, score: acc + score
        )
        return (
            self._fits(documents)
            .withColumn("total", total)
            .select("id", "total", posexplode_outer("fits").alias("at", "found"))
            .select(
                "id",
                (coalesce("at", lit(0)) + 1).alias("position"),
                "found.topic",
                (col("found.fit") / col("total")).alias("share"),
            )
            .join(broadcast(self._topics), "topic", "left")
            .select("id", "position", "topic", "share", "leading_words")
        )

    def assign_names(self, articles: DataFrame, num_words: int) -> DataFrame:
        """Like :meth:`assign`, but return distinct ``topic_names`` of ``num_words`` top words."""
        names = lit(
            [
                " ".join(self._leading_words.get(n, [])[:num_words])
                for n in self._numbers
            ]
        )
        assigned = array_distinct(
            transform("fits", lambda entry: get(names, entry["topic"]))
        )
        return self._fits(articles.select("id", _words())).select(
            "id", assigned.alias("topic_names")
        )

    def _fits(self, documents: DataFrame) -> DataFrame:
        """Return ``fits`` per ``id``: the qualifying (topic, fit) pairs, highest score first."""

        def rank_topics(totals: Column, max_score: Column) -> Column:
            def apply_threshold(score: Column, topic: Column) -> Column:
                return when(
                    2 * score >= max_score,
                    struct((-score).alias("rank"), topic.alias("topic")),
                )

            return transform(
                sort_array(array_compact(transform(totals, apply_threshold))),
                lambda entry: struct(
                    entry["topic"].alias("topic"), (-entry["rank"]).alias("fit")
                ),
            )

        totals = col("totals")
        ranked = evaluate_once(
            array_max(totals), lambda max_score: rank_topics(totals, max_score)
        )
        return self._weights.totals(documents, "id").select("id", ranked.alias("fits"))


def discover_topics(
    articles: DataFrame,
    stop_words: Dictionary,
    model_path: str,
    topics: int = TOP_WORDS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Train a topic model, save it to the new ``model_path`` and assign topics to the articles.

    ``topics`` must be at least two. Fewer topics are produced only if the articles don't form that
    many distinct clusters. Returns the same output as :meth:`TopicModel.assign`.
    """
    documents = checkpoint_rows(
        stop_words.remove_from(articles.select("id", _words()), "words")
    )
    _save_model(
        _compute_topic_word_stats(
            documents.filter(size("words") > 0), topics, dimensions
        ),
        model_path,
    )
    return TopicModel(articles.sparkSession, model_path).assign_from_words(documents)


def _words() -> Column:
    """Return distinct keyword-length words, excluding entities, which mark stories, not topics."""
    clean_text = regexp_replace(article_text(), f"{ENTITY_PATTERN}|{_MARKUP}", " ")
    return array_distinct(tokenize(clean_text, KEYWORD_MIN_LENGTH)).alias("words")


def _compute_topic_word_stats(
    documents: DataFrame, topics: int, dimensions: int
) -> DataFrame:
    """Cluster the articles and aggregate ``articles`` and ``mass`` per ``topic`` and ``word``."""

    def aggregate_word_stats(clustered: DataFrame) -> DataFrame:
        normalized = clustered.withColumn("mass", 1 / sqrt(size("words")))
        return materialize(
            normalized.select("topic", "mass", explode("words").alias("word"))
            .groupBy("topic", "word")
            .agg(count("*").alias("articles"), F.sum("mass").alias("mass"))
        ).withColumn("all_articles", lit(num_documents))

    num_documents = documents.count()
    if not num_documents:
        return aggregate_word_stats(documents.withColumn("topic", lit(0)))
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=dimensions)
    # Add an empty document so no word has zero IDF; cosine distance needs non-zero vectors.
    empty_document = documents.sparkSession.range(0, 1, 1, 1).select(
        array().alias("words")
    )
    term_frequencies = hashing_tf.transform(
        documents.select("words").union(empty_document)
    )
    idf = IDF(inputCol="counts", outputCol="features").fit(term_frequencies)
    # The block solver compares a block of articles with one centroid at a time, for cache locality.
    kmeans = KMeans(
        k=topics,
        distanceMeasure="cosine",
        predictionCol="topic",
        seed=1,
        solver="block",
    )
    with cached(
        idf.transform(hashing_tf.transform(documents)).select("words", "features")
    ) as df:
        return aggregate_word_stats(kmeans.fit(df).transform(df))


def _save_model(word_stats: DataFrame, model_path: str) -> None:
    """Write each word's topic weights and each topic's most distinctive words."""
    # Window and broadcast are bounded: a word has at most one row per topic, and a topic one norm.
    word_window = Window.partitionBy("word")
    centroid = col("centre")
    tfidf = materialize(
        word_stats.withColumn("articles", F.sum("articles").over(word_window))
        .withColumn("rarity", ln((col("all_articles") + 1) / col("articles")))
        .withColumn("centre", col("mass") * col("rarity"))
    )
    norms = tfidf.groupBy("topic").agg(sqrt(F.sum(centroid * centroid)).alias("length"))
    centroids = tfidf.join(broadcast(norms), "topic").withColumn(
        "centre", centroid / col("length")
    )

    weight = ceil(centroid * col("rarity") * _WEIGHT_UNITS).alias("weight")
    weights = collect_list(struct("topic", weight)).alias("weights")
    centroids.groupBy("word", "articles").agg(weights).write.parquet(
        f"{model_path}/words"
    )

    scored = centroids.withColumn(
        "telling", centroid * centroid / F.sum(centroid).over(word_window)
    )
    top_words = top_per_key(
        scored, ["topic"], [desc("telling"), "word"], LEADING_WORDS, "place"
    )
    ranked = sort_array(collect_list(struct("place", "word")))["word"].alias(
        "leading_words"
    )
    top_words.groupBy("topic").agg(ranked).write.parquet(f"{model_path}/topics")
