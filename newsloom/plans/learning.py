"""Queries that train a model on the current articles, save it and score every article."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsloom.learning import classifier, names, topics
from newsloom.operators.enrichment import WordLists
from newsloom.operators.groups import salted_lookup
from newsloom.plans.common import (
    PARTITION_BY_DAY,
    HOT_CUTOFF,
    read_current_articles,
    build_ingest_settings,
    create_scratch_storage,
    create_scratch_warehouse,
    topic,
)
from newsloom.schemas import POSITION_COLUMNS
from newsloom.scratch import create_scratch_folder
from newsloom.session import run_concurrently
from newsloom.settings import Enrichment
from newsloom.sources.datasets import read_dataset
from newsloom.streaming.ingest import Ingest
from newsloom.streaming.suggestions import CategorySuggester

_TEXT = ("title", "description")


def _model_path(spark: SparkSession, name: str) -> str:
    return create_scratch_warehouse(spark).path(f"models/{name}")


def _train_category_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    articles = read_current_articles(spark, data_dir, *_TEXT, "published", "category")
    labelled = classifier.label_by_category(articles)
    return classifier.train_and_predict(labelled, HOT_CUTOFF, model_path)


def _train_sentiment_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    articles = read_current_articles(spark, data_dir, *_TEXT, "published")
    sentiment_labels = read_dataset(spark, data_dir, "sentiment_labels")
    labelled = classifier.label_by_judgement(articles, sentiment_labels)
    return classifier.train_and_predict(labelled, HOT_CUTOFF, model_path)


def _train_topic_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    articles = read_current_articles(spark, data_dir, *_TEXT)
    return topics.discover_topics(
        articles, WordLists(spark, data_dir).stop_words, model_path
    )


def _train_entity_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    return names.train_entity_model(
        read_current_articles(spark, data_dir, *_TEXT, "author"), model_path
    )


def learn_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every article, holding out the hot window as the test set."""
    return _train_category_model(spark, data_dir, _model_path(spark, "category"))


def category_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the category model per label on the held-out hot window."""
    return classifier.evaluate_by_label(learn_category(spark, data_dir))


def stream_suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved category model to the streamed articles that lack a usable category."""
    model_path = _model_path(spark, "category")
    _train_category_model(spark, data_dir, model_path)
    scratch_dir = create_scratch_folder(spark, CategorySuggester.name)
    suggester = CategorySuggester(
        spark, topic(spark, data_dir), scratch_dir, model_path
    )
    suggester.run()
    return suggester.read()


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on editor labels, holding out the hot window, and predict each article's sentiment."""
    return _train_sentiment_model(spark, data_dir, _model_path(spark, "sentiment"))


def learn_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised topic model, and return each article's topics and their top terms."""
    return _train_topic_model(spark, data_dir, _model_path(spark, "topics"))


def learn_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's person and organization entities, even without capitalization cues."""
    return _train_entity_model(spark, data_dir, _model_path(spark, "names"))


def stream_learned_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with saved sentiment, topic and entity models; join predictions to editor labels."""
    models_dir = create_scratch_folder(spark, "models")
    trainers = {
        "sentiment": _train_sentiment_model,
        "topics": _train_topic_model,
        "names": _train_entity_model,
    }
    run_concurrently(
        spark,
        [
            partial(train, spark, data_dir, f"{models_dir}/{name}")
            for name, train in trainers.items()
        ],
    )
    settings = build_ingest_settings(
        spark,
        data_dir,
        create_scratch_storage(spark, partition_by=PARTITION_BY_DAY),
        admit="well_formed",
        stores=("analytics",),
        enrichment=Enrichment(enabled=True, dictionaries=data_dir, models=models_dir),
    )
    ingest = Ingest(spark, settings)
    ingest.run()
    labels = classifier.unanimous_judgements(
        read_dataset(spark, data_dir, "sentiment_labels")
    )
    labelled = salted_lookup(
        ingest.writer.analytics.read(), labels, "id", POSITION_COLUMNS
    )
    return labelled.select(
        *POSITION_COLUMNS, "id", "label", "sentiment", "topics", "entities"
    )
