"""Tests that saved models run inference without unnecessary shuffles. All texts and names are synthetic."""

import pytest

from newsloom.learning import classifier, names, topics, weights
from newsloom.operators.enrichment import WordLists
from tests.support import (
    REFERENCE_TIME,
    assert_same_rows,
    history,
    get_query_plan,
    collect_records,
    values,
)
from tests.test_learning import FAMILY_NAMES, GIVEN_NAMES, article, make_topic_articles


@pytest.fixture(scope="module")
def models(spark, datasets, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    articles_df = make_topic_articles(spark)
    stop_words = WordLists(spark, datasets["odd"]).stop_words
    topics.discover_topics(
        articles_df, stop_words, f"{model_dir}/topics", topics=6, dimensions=256
    )
    classifier.train_and_predict(
        classifier.label_by_category(articles_df), REFERENCE_TIME, f"{model_dir}/labels"
    )
    return {
        "topics": lambda: topics.TopicModel(spark, f"{model_dir}/topics").assign(
            articles_df
        ),
        "labels": lambda: classifier.ArticleClassifier(
            spark, f"{model_dir}/labels"
        ).predict(articles_df, "id"),
    }


@pytest.mark.parametrize("kind", ["topics", "labels"])
def test_inference_plan_has_no_word_shuffle_or_window(models, many_tasks, kind):
    plan = get_query_plan(models[kind]())
    assert "hashpartitioning(word" not in plan and "Window" not in plan


@pytest.mark.parametrize("kind", ["topics", "labels"])
def test_predictions_are_independent_of_broadcast_limit(models, monkeypatch, kind):
    expected = collect_records(models[kind]())
    for broadcast_bytes in (0, 1000):
        monkeypatch.setattr(weights, "BROADCAST_BYTES", broadcast_bytes)
        assert_same_rows(collect_records(models[kind]()), expected)


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_entity_extraction_uses_no_window_and_handles_arrow_batch_boundaries(
    spark, tmp_path, tiny_batches
):
    full_names = [
        f"{given} {family}" for given in GIVEN_NAMES for family in FAMILY_NAMES
    ]
    training_rows = [
        article(name, f"Today the mayor met {name} there.", author=name)
        for name in full_names
    ]
    model_path = str(tmp_path / "model")
    names.train_entity_model(history(spark, *training_rows), model_path)

    consecutive_names = " ".join(full_names * 2)
    test_df = history(
        spark, article("all", f"We met {consecutive_names}"), article("none", "We met")
    )
    entities_df = names.extract_entities(test_df, model_path)
    assert "Window" not in get_query_plan(entities_df)
    assert values(entities_df, "id", "entity", "mentions") == [
        ("all", name, 2) for name in full_names
    ]
