"""Test streaming ingest across batches, failures and restarts. Invalid payloads are synthetic."""

import logging
import random
from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from newsloom.plans import ingest_sql
from newsloom.schemas import (
    ARTICLE,
    BINARY,
    ENRICHMENT,
    INT,
    LONG,
    MESSAGE,
    POSITION_COLUMNS,
    TIMESTAMP,
    record,
)
from newsloom.settings import Enrichment, Settings, Source
from newsloom.sources.topic import from_kafka, kafka_options
from newsloom.streaming.ingest import Ingest, RawHotIngest
from tests.odd_rows import make_edge_case_datasets
from tests.support import (
    REFERENCE_TIME,
    assert_matches_sql,
    days_ago,
    make_dataframe,
    make_message,
    messages,
    payload,
    collect_records,
    values,
)


@pytest.fixture
def settings(storage, topic):
    return Settings(storage, topic.source(), clock=REFERENCE_TIME)


def test_output_is_independent_of_batching_order_and_restarts(
    spark, datasets, topic, settings
):
    raw_messages = make_edge_case_datasets()["raw_news"]
    random.Random(4).shuffle(raw_messages)
    for batches in ([raw_messages[:60], raw_messages[60:61]], [raw_messages[61:]]):
        for batch in batches:
            topic.send(*batch)
        ingest = Ingest(spark, settings)
        raw_ingest = RawHotIngest(spark, settings)
        ingest.run()
        raw_ingest.run()

    for store in ("analytics", "hot"):
        stored_df = (
            getattr(ingest.writer, store)
            .read()
            .select(*POSITION_COLUMNS, *ARTICLE.names)
        )
        sql = f"SELECT * EXCLUDE store FROM ({ingest_sql.STREAM_INGEST}) WHERE store = '{store}'"
        assert_matches_sql(stored_df, datasets["odd"], sql)
    assert_matches_sql(raw_ingest.read(), datasets["odd"], ingest_sql.LIVE_HOT_INGEST)


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("hot", "upsert"),
        ("analytics", "append"),
        ("quarantine", "append"),
        ("batch_log", "append"),
    ],
)
def test_failed_write_stops_stream_and_delayed_restart_completes_batch(
    spark, topic, settings, table, write
):
    topic.send(
        make_message(0, payload("a", days_ago(7))), make_message(1, payload(None))
    )
    failing_ingest = Ingest(spark, settings)
    setattr(
        getattr(failing_ingest.writer, table),
        write,
        Mock(side_effect=OSError("disk full")),
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        failing_ingest.run()

    restarted_ingest = Ingest(
        spark, replace(settings, clock=REFERENCE_TIME + timedelta(days=30))
    )
    restarted_ingest.run()
    writer = restarted_ingest.writer
    timestamps = values(writer.analytics.read(), "msg_offset", "processing_timestamp")
    assert timestamps == [(0, REFERENCE_TIME), (1, REFERENCE_TIME)]
    assert values(writer.hot.read(), "id") == ["a"]
    assert values(writer.quarantine.read(), "value", "errors") == [
        (payload(None), ["missing:id"])
    ]
    assert values(
        restarted_ingest.read(), "batch_id", "total_articles", "hot_count"
    ) == [(0, 2, 2)]


def test_nothing_is_written_for_empty_batches_or_idle_restarts(
    spark, topic, settings, caplog
):
    topic.send()
    topic.send(make_message(0, payload("old", days_ago(8))), make_message(1, b"<html>"))
    ingest = Ingest(spark, settings)
    with caplog.at_level(logging.INFO, "newsloom"):
        ingest.run()
    snapshot_before_restart = ingest.writer.analytics.log.snapshot()
    Ingest(spark, settings).run()

    assert ingest.writer.analytics.log.snapshot() == snapshot_before_restart
    assert ingest.writer.hot.buckets.folders() == []
    assert "batch 1: 2 messages, 0 hot" in caplog.text and "batch 0" not in caplog.text
    (metrics,) = collect_records(ingest.read())
    assert metrics["analytics_count"] == 2 and metrics["processing_time_ms"] > 0


def test_latest_starting_offsets_skip_backlog_only_on_first_start(
    spark, topic, settings
):
    settings = replace(settings, source=topic.source("latest"), stores=("hot",))
    topic.send(make_message(0, payload("before")))
    query = Ingest(spark, settings).start("100 milliseconds")
    try:
        topic.send(make_message(1, payload("while running")))
        query.processAllAvailable()
    finally:
        query.stop()
    topic.send(make_message(2, payload("while stopped")))
    restarted_ingest = Ingest(spark, settings)
    restarted_ingest.run()
    assert values(restarted_ingest.writer.hot.read(), "id") == [
        "while running",
        "while stopped",
    ]


def test_enrichment_can_be_enabled_for_existing_table(spark, datasets, topic, settings):
    enabled_config = Enrichment(
        enabled=True, topics=False, dictionaries=datasets["odd"]
    )
    for offset, enrichment in enumerate([Enrichment(), enabled_config]):
        topic.send(make_message(offset, payload("a", title="Good news")))
        ingest = Ingest(spark, replace(settings, enrichment=enrichment))
        ingest.run()
    stored_df = ingest.writer.analytics.read().orderBy("msg_offset")
    before, after = collect_records(stored_df.select(*ENRICHMENT.names))
    assert before == dict.fromkeys(ENRICHMENT.names)
    assert (after["sentiment"], after["topics"]) == ("positive", None)


def test_folder_count_stays_bounded_across_batches(spark, topic, settings):
    for batch_id in range(30):
        topic.send(
            make_message(2 * batch_id, payload("a")),
            make_message(2 * batch_id + 1, payload("b", None)),
        )
    ingest = Ingest(spark, replace(settings, stores=("analytics",)))
    folder_counts = []
    writer = ingest.writer
    original_store = ingest.store

    def store_and_count_folders(batch_df, batch_marker):
        original_store(batch_df, batch_marker)
        folder_counts.append(
            len(writer.analytics.folders()) + len(writer.batch_log.folders())
        )

    ingest.store = store_and_count_folders
    ingest.run()
    assert folder_counts[9::10] == [3, 3, 3] and max(folder_counts) == 3 * 10
    assert values(writer.analytics.read(), "msg_offset") == list(range(60))


def test_kafka_options_and_records_are_mapped(spark):
    source = Source(
        "broker:9092", group_id="store", options={"maxOffsetsPerTrigger": "9"}
    )
    assert kafka_options(source) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "raw_news",
        "startingOffsets": "latest",
        "kafka.group.id": "store",
        "maxOffsetsPerTrigger": "9",
    }
    schema = record(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    kafka_record = {
        "key": b"feed",
        "value": b"{}",
        "partition": 3,
        "offset": 7,
        "timestamp": REFERENCE_TIME,
    }
    messages_df = from_kafka(make_dataframe(spark, [kafka_record], schema))
    assert messages_df.schema == MESSAGE
    assert collect_records(messages_df) == [
        make_message(7, b"{}", partition=3, arrived_at=REFERENCE_TIME)
    ]
