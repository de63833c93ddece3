"""Test the trained models on held-out articles and small synthetic corpora."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, upper

from newsloom.functions.text import article_text
from newsloom.learning import classifier, names, topics
from newsloom.operators.enrichment import WordLists
from newsloom.operators.parsing import parse_messages
from newsloom.plans import learning
from newsloom.plans.common import read_current_articles
from newsloom.schemas import POSITION_COLUMNS, STRING, record
from newsloom.sources.datasets import read_dataset
from newsloom.streaming.suggestions import CategorySuggester
from tests.support import (
    REFERENCE_TIME,
    days_ago,
    make_dataframe,
    history,
    make_message,
    payload,
    collect_records,
    stored,
    values,
)

VOCABULARIES = {
    "sports": "goal match team coach league score".split(),
    "politics": "vote poll party senate ballot minister".split(),
    "science": "atom orbit cell genome quark fossil".split(),
}
GIVEN_NAMES = "Anna Carl Eva Ivan Nora Omar".split()
FAMILY_NAMES = "Berg Dorn Falk Holm Lund Roth".split()


def article(article_id, title, **overrides):
    return stored(1, article_id, days_ago(10), title=title) | overrides


def make_topic_articles(spark):
    rng = random.Random(9)
    rows = [
        article(f"{category}-{i}", " ".join(rng.sample(words, 4)), category=category)
        for category, words in VOCABULARIES.items()
        for i in range(100)
    ]
    return history(spark, *rows)


@pytest.mark.parametrize("query", [learning.learn_category, learning.learn_sentiment])
def test_held_out_accuracy_exceeds_majority_class_baseline(spark, data_dir, query):
    predictions = values(
        query(spark, data_dir).filter("split = 'test'"), "label", "predicted"
    )
    majority_count = max(Counter(label for label, _ in predictions).values())
    correct_count = sum(label == predicted for label, predicted in predictions)
    assert (correct_count - majority_count) / len(predictions) > 0.2


def test_training_uses_only_non_conflicting_labels_before_split_time(spark, tmp_path):
    judgements = [
        ("a", "positive"),
        ("a", "unsure"),
        ("b", "positive"),
        ("b", "negative"),
    ]
    judgements += [("c", "negative"), ("d", "neutral"), ("unknown", "neutral")]
    schema = record(id=STRING, sentiment=STRING)
    judgements_df = make_dataframe(
        spark, [dict(zip(schema.names, pair)) for pair in judgements], schema
    )
    articles_df = history(
        spark,
        article("a", "fine"),
        article("b", None),
        article("c", "awful", published=days_ago(7)),
        article("d", "plain", published=None),
    )
    labelled_df = classifier.label_by_judgement(articles_df, judgements_df)
    result_df = classifier.train_and_predict(
        labelled_df, days_ago(7), str(tmp_path / "model")
    )
    assert values(result_df, *result_df.columns) == [
        ("a", "positive", "train", "positive"),
        ("b", None, "unlabelled", "positive"),
        ("c", "negative", "test", "positive"),
        ("d", "neutral", "test", "positive"),
    ]


def test_evaluation_metrics_use_only_test_split(spark):
    schema = record(split=STRING, label=STRING, predicted=STRING)
    rows = [
        ("test", "a", "a"),
        ("test", "a", "b"),
        ("test", "c", "a"),
        ("train", "b", "b"),
    ]
    predictions_df = make_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )
    metrics_df = classifier.evaluate_by_label(predictions_df)
    assert values(metrics_df, *metrics_df.columns) == [
        ("a", 2, 2, 1, 0.5, 0.5),
        ("b", 0, 1, 0, 0.0, None),
        ("c", 1, 0, 0, None, 0.0),
    ]


def test_saved_model_labels_streamed_articles_without_valid_category(
    spark, topic, tmp_path
):
    model_path = str(tmp_path / "model")
    labelled_df = classifier.label_by_category(make_topic_articles(spark))
    classifier.train_and_predict(labelled_df, days_ago(7), model_path)
    topic.send(
        make_message(
            0, payload("none", title="The TEAM lost its coach", category=None)
        ),
        make_message(1, payload("off-list", title="A ballot", category="world")),
        make_message(2, payload("declared", title="A ballot", category=" Sports")),
        make_message(3, None),
    )
    suggester = CategorySuggester(
        spark, topic.source(), str(tmp_path / "consumer"), model_path
    )
    suggester.run()
    suggestions = values(suggester.read(), "id", "predicted")
    assert suggestions == [("none", "sports"), ("off-list", "politics")]


def test_discovered_topics_match_categories_and_apply_to_new_articles(
    spark, datasets, tmp_path
):
    stop_words = WordLists(spark, datasets["odd"]).stop_words
    model_path = str(tmp_path / "model")
    assignments = collect_records(
        topics.discover_topics(make_topic_articles(spark), stop_words, model_path)
    )
    total_share_by_id = Counter()
    for row in assignments:
        assert set(row["leading_words"]) <= set(
            VOCABULARIES[row["id"].partition("-")[0]]
        )
        total_share_by_id[row["id"]] += row["share"]
    assert list(total_share_by_id.values()) == pytest.approx([1] * 300)

    new_df = history(
        spark, article("known", "A quark in orbit"), article("unknown", "Something")
    )
    assigned_df = (
        topics.TopicModel(spark, model_path).assign(new_df).filter("position = 1")
    )
    top_words_by_id = dict(values(assigned_df, "id", "leading_words"))
    assert "quark" in top_words_by_id["known"] and top_words_by_id["unknown"] is None


def make_rare_words(doc_index, count):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        f"rare{doc_index * count + i}".translate(digits_to_letters)
        for i in range(count)
    ]


def test_classifier_learns_single_occurrence_words_in_large_vocabulary(spark, tmp_path):
    categories = ["sports", "science"] * 15
    model_path = str(tmp_path / "model")
    documents = [make_rare_words(i, 10_000) for i in range(30)]
    rows = [
        article(f"{i}", " ".join(documents[i]), category=category)
        for i, category in enumerate(categories)
    ]
    classifier.train_and_predict(
        classifier.label_by_category(history(spark, *rows)), REFERENCE_TIME, model_path
    )
    new_df = history(
        spark, *[article(f"{i:02}", words[-1]) for i, words in enumerate(documents)]
    )
    predictions = values(
        classifier.ArticleClassifier(spark, model_path).predict(new_df, "id"),
        "id",
        "predicted",
    )
    assert [label for _, label in predictions] == categories


def test_topic_model_uses_full_vocabulary_and_assigns_all_matching_topics(
    spark, datasets, tmp_path
):
    stop_words = WordLists(spark, datasets["odd"]).stop_words
    model_path = str(tmp_path / "model")
    documents = [make_rare_words(i, 300) for i in range(5)]
    rows = [article(f"{i}", " ".join(words)) for i, words in enumerate(documents)]
    topics_df = topics.discover_topics(
        history(spark, *rows), stop_words, model_path, topics=5
    )
    assert values(topics_df, "topic") == list(range(5))

    mixed_df = history(
        spark, article("mixed", " ".join(words[-1] for words in documents))
    )
    assigned_df = topics.TopicModel(spark, model_path).assign(mixed_df)
    assert values(assigned_df, "topic", "share") == [
        (topic_id, 0.2) for topic_id in range(5)
    ]


def test_ingest_is_enriched_by_saved_models(spark, data_dir):
    enriched_df = learning.stream_learned_enrichment(spark, data_dir)
    parsed_df = parse_messages(read_dataset(spark, data_dir, "raw_news")).filter(
        "well_formed"
    )
    rows = collect_records(
        enriched_df.join(
            parsed_df.select(*POSITION_COLUMNS, article_text().alias("text")),
            [*POSITION_COLUMNS],
        )
    )
    assert len(rows) == enriched_df.count() == parsed_df.count()

    enrichment_by_text = {}
    for row in rows:
        enrichment = row["sentiment"], row["topics"], row["entities"]
        assert enrichment_by_text.setdefault(row["text"], enrichment) == enrichment
        assert all(entity and entity in row["text"] for entity in row["entities"])
    assert sum(bool(row["topics"] and row["entities"]) for row in rows) > 0.7 * len(
        rows
    )
    assert {row["sentiment"] for row in rows} == set(classifier.SENTIMENTS)


def test_entities_are_extracted_without_capitalisation_cues(spark, tmp_path):
    people = [f"{given} {family}" for given in GIVEN_NAMES for family in FAMILY_NAMES]
    rows = [
        article(
            name,
            f"Today the mayor met {name} at the {name} Institute today.",
            author=name,
        )
        for name in people
    ]
    rows += [
        article(f"ja{n}", "市長は山田 太郎と会った。", author="山田 太郎")
        for n in range(5)
    ]
    model_path = str(tmp_path / "model")
    learned_entities_df = names.train_entity_model(history(spark, *rows), model_path)
    assert learned_entities_df.count() == 2 * len(people) + 5

    new_df = history(
        spark,
        article("capitals", "THE MAYOR MET NORA HOLM TODAY"),
        article("caseless", "山田 太郎は市長と会った。"),
        article("in a row", "The mayor met Anna Berg Carl DornEva Falk."),
        article(
            "opening",
            "Omar Roth Institute met the mayor. Today Ivan Lund met the mayor.",
        ),
    )
    assert values(
        names.extract_entities(new_df, model_path),
        "id",
        "entity",
        "kind",
        "caseless_mentions",
    ) == [
        ("capitals", "Nora Holm", "person", 1),
        ("caseless", "山田 太郎", "person", 1),
        ("in a row", "Anna Berg", "person", 0),
        ("in a row", "Carl Dorn", "person", 0),
        ("in a row", "Eva Falk", "person", 0),
        ("opening", "Ivan Lund", "person", 0),
        ("opening", "Omar Roth Institute", "organisation", 0),
    ]


def test_entity_precision_and_recall_on_uppercased_held_out_articles(
    spark, data_dir, tmp_path
):
    articles_df = read_current_articles(
        spark, data_dir, "title", "description", "author", "published"
    )
    is_held_out = col("published") >= days_ago(7)
    model_path = str(tmp_path / "model")
    names.train_entity_model(articles_df.filter(~is_held_out), model_path)

    held_out_df = articles_df.filter(is_held_out)
    uppercased_df = held_out_df.withColumns(
        {column: upper(column) for column in ("title", "description")}
    )
    extracted = set(
        values(names.extract_entities(uppercased_df, model_path), "id", "entity")
    )
    text_by_id = dict(values(held_out_df, "id", article_text()))
    # Ground truth: two capitalised words between lower-case words are an unambiguous name.
    name_pattern = re.compile(r"\b[a-z]+ ([A-Z][a-z]+ [A-Z][a-z]+)(?= [a-z])")
    expected = {
        (article_id, name)
        for article_id, text in text_by_id.items()
        for name in name_pattern.findall(text)
    }
    assert (
        sum(name in text_by_id[article_id] for article_id, name in extracted)
        / len(extracted)
        > 0.8
    )
    assert len(extracted & expected) / len(expected) > 0.8
