import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from newsloom.functions.arrays import most_frequent, value_counts
from newsloom.jobs.publishing import enrich_new_articles
from newsloom.operators.enrichment import WordLists, enrich
from newsloom.schemas import ENRICHMENT, STRING_ARRAY, record
from newsloom.settings import Enrichment
from newsloom.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    days_ago,
    make_dataframe,
    history,
    collect_records,
    stored,
    values,
)


@pytest.fixture
def switches(datasets):
    return Enrichment(enabled=True, dictionaries=datasets["odd"])


def enriched(spark, config, description):
    article_df = history(spark, stored(1, "a", title=None, description=description))
    word_lists = WordLists(spark, config.dictionaries)
    return collect_records(
        enrich(article_df, word_lists, config).select(*ENRICHMENT.names)
    )[0]


def test_array_value_counts_match_python_counter(spark):
    rng = random.Random(1)
    rows = [{"words": rng.choices("abcdefgé", k=rng.randrange(20))} for _ in range(300)]
    words = col("words")
    result_df = make_dataframe(spark, rows, record(words=STRING_ARRAY)).withColumns(
        {"counts": value_counts(words), "top": most_frequent(words, 3)}
    )
    for row in collect_records(result_df):
        counts = Counter(row["words"])
        assert [tuple(count.values()) for count in row["counts"]] == sorted(
            counts.items()
        )
        assert row["top"] == sorted(sorted(counts), key=counts.get, reverse=True)[:3]


def test_enrich_populates_all_enrichment_columns(spark, switches):
    assert enriched(spark, switches, "Anna Berg: vote, vote! This poll is bad.") == {
        "entities": ["Anna Berg"],
        "sentiment": "negative",
        "topics": ["politics"],
        "keywords": ["vote", "anna", "berg", "poll"],
        "readability_score": pytest.approx(4.71 * 29 / 8 + 0.5 * 8 / 2 - 21.43),
    }


def test_long_text_is_not_truncated(spark, switches):
    result = enriched(spark, switches, "Xy " * 30_000 + "good goal goal goal")
    assert result["entities"] == [" ".join(["Xy"] * 30_000)]
    assert (result["sentiment"], result["topics"]) == ("positive", ["sports"])
    assert result["keywords"] == ["goal", "good"]


@pytest.mark.parametrize("off", ["entities", "sentiment", "topics", "keywords"])
def test_disabled_enrichment_nulls_only_its_own_column(spark, switches, off):
    result = enriched(spark, Enrichment(**vars(switches) | {off: False}), "Some text.")
    assert [name for name, value in result.items() if value is None] == [off]


def test_joined_and_inlined_dictionaries_give_same_result(spark, datasets, switches):
    articles_df = read_dataset(spark, datasets["odd"], "article_history")
    inline_rows, joined_rows = (
        collect_records(
            enrich(
                articles_df, WordLists(spark, datasets["odd"], inline_limit), switches
            )
        )
        for inline_limit in (100, 1)
    )
    assert_same_rows(joined_rows, inline_rows)


def test_incremental_enrichment_appends_only_new_articles(spark, warehouse, switches):
    table = warehouse.enriched()
    initial_rows = [stored(1, "a"), stored(1, "a"), stored(2, None, None)]
    enrich_new_articles(history(spark, *initial_rows), table, switches)
    enrich_new_articles(
        history(spark, *initial_rows, stored(3, "a", days_ago(3))), table, switches
    )
    assert values(table.read(), "ingest_seq") == [1, 2, 3]
