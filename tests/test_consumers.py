"""Tests that each consumer matches its reference SQL regardless of batching, ordering and restarts."""

import random
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.plans import streams_sql
from newsloom.sources.datasets import read_dataset
from newsloom.streaming.articles import (
    PartitionCounts,
    RecentArticlesConsumer,
    UpdateClassifier,
    LatestVersionsConsumer,
)
from newsloom.streaming.distinct import MessageDeduplicator, TagWindows
from newsloom.streaming.totals import FeedActivity, FeedTotals, LateArrivals
from tests.odd_rows import make_edge_case_datasets
from tests.support import (
    REFERENCE_TIME,
    assert_matches_sql,
    days_ago,
    history,
    make_message,
    payload,
    stored,
    values,
)

SENT_MESSAGES = make_edge_case_datasets()["raw_news"]
EXPECTED_SQL_BY_CONSUMER = {
    FeedTotals: streams_sql.STREAM_STORAGE_METRICS,
    LateArrivals: streams_sql.STREAM_LATE_ARRIVALS,
    FeedActivity: streams_sql.STREAM_FEED_ACTIVITY,
    PartitionCounts: streams_sql.STREAM_PARTITION_COUNTS,
    LatestVersionsConsumer: streams_sql.STREAM_KEEP_VERSIONS,
    RecentArticlesConsumer: streams_sql.STREAM_RECENT_ARTICLES,
    UpdateClassifier: streams_sql.STREAM_CLASSIFY_UPDATES,
    TagWindows: streams_sql.STREAM_TAG_WINDOWS,
}


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr("newsloom.streaming.consumer.BATCHES_PER_COMPACTION", 2)


def consume_with_crash_before_commit(topic, consumer_factory):
    """Consume two shuffled batches, crash after storing the second but before Spark commits it, then restart."""
    shuffled_messages = random.Random(8).sample(SENT_MESSAGES, len(SENT_MESSAGES))
    topic.send(*shuffled_messages[:70])
    topic.send(*shuffled_messages[70:])
    failing_consumer = consumer_factory()
    original_store = failing_consumer.store

    def store_then_fail(batch, mark):
        original_store(batch, mark)
        if mark.batch_id == 1:
            raise OSError("power cut")

    failing_consumer.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_consumer.run()
    restarted_consumer = consumer_factory()
    restarted_consumer.run()
    return restarted_consumer.read()


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_CONSUMER, ids=lambda kind: kind.name)
def test_consumer_matches_reference_sql_after_crash_recovery(
    spark, datasets, topic, tmp_path, kind
):
    snapshot_df = read_dataset(spark, datasets["odd"], "hot_articles")
    extra_args = {FeedTotals: [REFERENCE_TIME], UpdateClassifier: [snapshot_df]}.get(
        kind, []
    )
    consumer_dir = str(tmp_path / "consumer")
    result_df = consume_with_crash_before_commit(
        topic, lambda: kind(spark, topic.source(), consumer_dir, *extra_args)
    )
    assert_matches_sql(result_df, datasets["odd"], EXPECTED_SQL_BY_CONSUMER[kind])


def test_duplicate_messages_are_emitted_once_with_an_original_offset(
    spark, topic, tmp_path
):
    consumer_dir = str(tmp_path / "consumer")
    result_df = consume_with_crash_before_commit(
        topic, lambda: MessageDeduplicator(spark, topic.source(), consumer_dir)
    )
    output_rows = values(result_df, *result_df.columns)
    input_rows = {
        tuple(row[column] for column in result_df.columns) for row in SENT_MESSAGES
    }
    assert set(output_rows) <= input_rows
    assert (
        len(output_rows)
        == len({row[:2] for row in output_rows})
        == len({row[:2] for row in input_rows})
    )


def test_backdated_update_restores_evicted_article_to_recent_list(
    spark, topic, tmp_path
):
    consumer = RecentArticlesConsumer(
        spark, topic.source(), str(tmp_path / "consumer"), limit=2
    )
    topic.send(
        *[
            make_message(age, payload(article_id, days_ago(age)))
            for age, article_id in enumerate("abc")
        ]
    )
    consumer.run()
    assert values(consumer.read(), "position", "id") == [(1, "a"), (2, "b")]
    topic.send(make_message(3, payload("a", days_ago(9))))
    consumer.run()
    assert values(consumer.read(), "position", "id") == [(1, "b"), (2, "c")]


def test_late_message_merges_two_activity_sessions(spark, topic, tmp_path):
    first, middle, last = (
        make_message(hours, None, arrived_at=REFERENCE_TIME + timedelta(hours=hours))
        for hours in range(3)
    )
    consumer = FeedActivity(spark, topic.source(), str(tmp_path / "consumer"))
    topic.send(first, last)
    consumer.run()
    assert values(consumer.read(), "messages") == [1, 1]
    topic.send(middle)
    consumer.run()
    assert values(consumer.read(), "messages") == [3]


def test_hot_cutoff_is_recomputed_per_batch_without_fixed_clock(spark, topic, tmp_path):
    consumer = FeedTotals(spark, topic.source(), str(tmp_path / "consumer"), hot_days=0)
    query = consumer.start("100 milliseconds")
    try:
        now = datetime.now(UTC)
        publish_times = [now - timedelta(milliseconds=1), now + timedelta(days=1)]
        topic.send(
            *[
                make_message(offset, payload("a", published))
                for offset, published in enumerate(publish_times)
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(consumer.read(), "total_articles", "hot_count") == [(2, 1)]


def test_recent_list_updates_without_scanning_article_table(spark, topic, tmp_path):
    consumer = RecentArticlesConsumer(
        spark, topic.source(), str(tmp_path / "consumer"), limit=2
    )
    consumer.table.read = consumer.table.folders = None
    topic.send(
        *[
            make_message(age, payload(article_id, days_ago(age)))
            for age, article_id in enumerate("abc")
        ]
    )
    consumer.run()
    assert values(consumer.read(), "position", "id") == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    "kind", [PartitionCounts, UpdateClassifier], ids=lambda kind: kind.name
)
def test_small_batch_reads_only_affected_bucket(spark, topic, tmp_path, kind):
    ids = [f"article {index}" for index in range(40)]
    extra_args = (
        [history(spark, *[stored(1, article_id) for article_id in ids])]
        if kind is UpdateClassifier
        else []
    )
    consumer = kind(spark, topic.source(), str(tmp_path / "consumer"), *extra_args)
    topic.send(
        *[
            make_message(offset, payload(article_id))
            for offset, article_id in enumerate(ids)
        ]
    )
    consumer.run()

    table = (consumer.digests if extra_args else consumer.places).buckets
    table.read = Mock(wraps=table.read)
    topic.send(make_message(40, payload(ids[0])))
    consumer.run()
    assert {len(call.args[0]) for call in table.read.call_args_list} == {1}
