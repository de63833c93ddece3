"""Enrich articles using word lists and rules or trained models, depending on the settings."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    first,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from newsloom.functions.identity import fingerprint
from newsloom.functions.text import article_text
from newsloom.learning.classifier import ArticleClassifier
from newsloom.learning.names import extract_entities
from newsloom.learning.topics import TopicModel
from newsloom.operators.enrichment import WordLists, enrich
from newsloom.operators.groups import find_skewed_keys, salted_join
from newsloom.settings import Enrichment

_WORDS_IN_TOPIC_NAME = 3


class Enricher:
    """Adds the five enrichment columns. Word lists and models are loaded lazily and cached.

    If ``settings.models`` is set, sentiment, topics and entities come from the models in its
    ``sentiment``, ``topics`` and ``names`` subfolders. Inference runs once per distinct text.
    """

    def __init__(self, spark: SparkSession, settings: Enrichment):
        self._spark = spark
        self._switches = settings
        self._words = WordLists(spark, settings.dictionaries)

    def __call__(self, articles: DataFrame) -> DataFrame:
        settings = self._switches
        if settings.models is None:
            return enrich(articles, self._words, settings)

        # Make the join key non-nullable, or each join rehashes the texts for its null check.
        keyed = articles.withColumn(
            "_text", coalesce(fingerprint(article_text()), lit(b""))
        )
        texts = keyed.groupBy(col("_text").alias("id")).agg(
            first(article_text()).alias("description"), lit("").alias("title")
        )
        predictions, columns = texts, {}
        if settings.sentiment:
            predictions = predictions.join(
                self._sentiment.predict(texts, "id"), "id", "left"
            )
            columns["sentiment"] = col("predicted")
        if settings.topics:
            topic_names = self._topics.assign_names(texts, _WORDS_IN_TOPIC_NAME)
            predictions = predictions.join(topic_names, "id", "left")
            columns["topics"] = coalesce("topic_names", array())
        if settings.entities:
            entities = extract_entities(texts, f"{settings.models}/names").groupBy("id")
            predictions = predictions.join(
                entities.agg(collect_set("entity").alias("names")), "id", "left"
            )
            columns["entities"] = _restore_surface_forms(
                coalesce("names", array()), col("description")
            )

        rule_settings = replace(settings, sentiment=False, topics=False, entities=False)
        rule_output = enrich(keyed, self._words, rule_settings)
        model_output = predictions.withColumns(columns).select(
            col("id").alias("_text"), *columns
        )
        skewed_keys = find_skewed_keys(keyed.groupBy("_text").count())
        joined = salted_join(
            rule_output.drop(*columns),
            model_output,
            "_text",
            articles.columns,
            skewed_keys,
        )
        return joined.select(*rule_output.columns).drop("_text")

    @cached_property
    def _sentiment(self) -> ArticleClassifier:
        return ArticleClassifier(self._spark, f"{self._switches.models}/sentiment")

    @cached_property
    def _topics(self) -> TopicModel:
        return TopicModel(self._spark, f"{self._switches.models}/topics")


def _restore_surface_forms(entities: Column, text: Column) -> Column:
    """Return the entities as they appear in the text, where case or spacing may differ."""

    def find_surface_form(entity: Column) -> Column:
        pattern = concat(lit("(?iu)"), F.replace(entity, lit(" "), lit(r"\p{Zs}*")))
        first_match = get(regexp_extract_all(text, pattern, 0), 0)
        return when(text.contains(entity), entity).otherwise(first_match)

    return sort_array(
        array_distinct(array_compact(transform(entities, find_surface_form)))
    )
