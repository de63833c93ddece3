"""Text classifiers for category and sentiment, trained on labelled articles.

The model is complement naive Bayes on binary bag-of-words features (Rennie et al., 2003). It trains
in a single pass and handles class imbalance and short texts well. Weights are stored as a table
with one row per training word, so the vocabulary is never truncated.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from newsloom.functions import text
from newsloom.functions.labels import normalize_category
from newsloom.learning.weights import WordWeights
from newsloom.operators.parsing import published_since
from newsloom.scratch import checkpoint_rows, materialize
from newsloom.sources.files import SharedFolder

SENTIMENTS = ("positive", "negative", "neutral")

# Bias token added to every text, so that empty texts can also be trained on and classified.
_ANY_TEXT = "*"

# Weights are fixed-point integers (millionths), so their sum doesn't depend on row order.
_WEIGHT_UNITS = 1_000_000


class ArticleClassifier:
    """A classifier loaded from a model saved by :func:`train_and_predict`."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._labels = SharedFolder(spark, model_path).read_record("labels")["labels"]
        self._weights = WordWeights(
            spark.read.parquet(f"{model_path}/weights"), len(self._labels)
        )

    def predict(self, articles: DataFrame, *key_columns: str) -> DataFrame:
        """Classify articles by title and description; return ``key_columns`` and ``predicted``."""
        return self.predict_from_words(
            articles.withColumn("words", _words()), *key_columns
        )

    def predict_from_words(self, df: DataFrame, *key_columns: str) -> DataFrame:
        if not self._labels:
            return df.select(*key_columns, lit(None).cast("string").alias("predicted"))
        scores = [
            struct(col("totals")[i].alias("score"), lit(label).alias("label"))
            for i, label in enumerate(self._labels)
        ]
        predicted = array_max(array(*scores))["label"].alias("predicted")
        return self._weights.totals(df, *key_columns).select(*key_columns, predicted)


def label_by_category(articles: DataFrame) -> DataFrame:
    """Add ``label``: the article's normalized category, if it is a declared category."""
    return articles.withColumn("label", normalize_category(col("category")))


def label_by_judgement(articles: DataFrame, judgements: DataFrame) -> DataFrame:
    """Add ``label``: the article's sentiment, if all of its valid judgements agree."""
    return articles.join(unanimous_judgements(judgements), "id", "left")


def unanimous_judgements(judgements: DataFrame) -> DataFrame:
    return (
        judgements.filter(col("sentiment").isin(*SENTIMENTS))
        .groupBy("id")
        .agg(
            when(F.min("sentiment") == F.max("sentiment"), F.min("sentiment")).alias(
                "label"
            )
        )
    )


def train_and_predict(
    labelled: DataFrame, test_from: datetime, model_path: str
) -> DataFrame:
    """Train on the labelled articles published before ``test_from``, then classify all articles.

    Returns ``id``, ``label``, ``split`` (``train``, ``test`` or ``unlabelled``) and ``predicted``.
    The model is saved to ``model_path``, which must be a new path, and can be loaded with
    :class:`ArticleClassifier`. Predictions are null if the training set is empty.
    """
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(~published_since(test_from), "train")
        .otherwise("test")
    )
    tokenized = checkpoint_rows(
        labelled.select("id", "label", split.alias("split"), _words().alias("words"))
    )
    _fit(tokenized.filter(col("split") == "train"), model_path)
    model = ArticleClassifier(labelled.sparkSession, model_path)
    return model.predict_from_words(tokenized, "id", "label", "split")


def evaluate_by_label(predictions: DataFrame) -> DataFrame:
    """Compute per-label ``precision`` and ``recall`` on the ``test`` split."""
    label = col("label")
    test_df = predictions.filter(col("split") == "test").withColumnRenamed(
        "label", "truth"
    )
    is_actual = col("truth") == label
    is_predicted = col("predicted") == label
    row_labels = array_distinct(array_compact(array("truth", "predicted")))
    return (
        test_df.withColumn("label", explode(row_labels))
        .groupBy("label")
        .agg(
            count_if(is_actual).alias("articles"),
            count_if(is_predicted).alias("predictions"),
            count_if(is_actual & is_predicted).alias("correct"),
        )
        .withColumn("precision", try_divide("correct", "predictions"))
        .withColumn("recall", try_divide("correct", "articles"))
    )


def _words() -> Column:
    return array_append(array_distinct(text.tokenize(text.article_text())), _ANY_TEXT)


def _fit(train_df: DataFrame, model_path: str) -> None:
    """Fit and save the model. A word's weight for a label is higher the rarer it is in the rest."""
    labels = sorted(train_df.agg(collect_set("label")).first()[0])
    complement_cols = [f"outside_{i}" for i in range(len(labels))]
    counts = materialize(
        train_df.select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("articles"),
            *[
                (count_if(col("label") != x) + 1).alias(n)
                for x, n in zip(labels, complement_cols)
            ],
        )
    )
    _, *totals = counts.agg(count("*"), *map(F.sum, complement_cols)).first()
    label_weights = [
        ln(total / col(name)) * _WEIGHT_UNITS
        for name, total in zip(complement_cols, totals)
    ]
    weights = array(*label_weights).cast("array<bigint>").alias("weights")
    counts.select("word", "articles", weights).write.parquet(f"{model_path}/weights")
    SharedFolder(train_df.sparkSession, model_path).publish_record(
        "labels", {"labels": labels}
    )
