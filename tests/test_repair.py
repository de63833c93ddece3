"""Test that repair jobs are resumable and idempotent. Invalid payloads are synthetic."""

from newsloom.jobs import ingest, repair
from newsloom.schemas import LEGACY_ARTICLE
from newsloom.settings import Settings
from tests.support import (
    REFERENCE_TIME,
    days_ago,
    make_dataframe,
    history,
    messages,
    payload,
    stored,
    values,
)


def test_backfill_inserts_each_missing_version_once(spark, warehouse):
    table = warehouse.analytics()
    table.append(history(spark, stored(1, "a", title="Known", description=None)))
    existing_payload = payload("a", title="Known", description=None)
    messages_df = messages(
        spark,
        existing_payload,
        payload("a"),
        payload("a"),
        payload("b", None),
        payload(None),
    )
    assert values(
        repair.backfill(table, messages_df, REFERENCE_TIME), "msg_offset"
    ) == [1, 3]
    assert repair.backfill(table, messages_df, REFERENCE_TIME).isEmpty()
    assert table.read().count() == 3


def test_legacy_migration_is_idempotent(spark, warehouse):
    valid_fields = {
        "title": "",
        "content": "Text",
        "published_at": REFERENCE_TIME,
        "language": "en",
    }
    url_by_id = {"first": "new", "retry": "new", "stored": "known", "no url": None}
    rows = [
        valid_fields | {"id": article_id, "url": url}
        for article_id, url in url_by_id.items()
    ]
    legacy_df = make_dataframe(spark, rows, LEGACY_ARTICLE)
    existing_df = history(spark, stored(1, "a", url="known"))
    target_table = warehouse.migrated()
    rejected_table = warehouse.rejected_legacy()
    for _ in range(2):
        repair.migrate_legacy(
            legacy_df, existing_df, target_table, rejected_table, REFERENCE_TIME
        )
    assert values(target_table.read(), "id", "description") == [("first", "Text")]
    assert values(rejected_table.read(), "id") == ["no url"]


def test_quarantine_malformed_is_idempotent(spark, warehouse):
    messages_df = messages(spark, b"\xff{", payload("a"), b"\xff{")
    for _ in range(2):
        ingest.quarantine_malformed(messages_df, warehouse.quarantine())
    quarantined = values(warehouse.quarantine().read(), "msg_offset", "value")
    assert quarantined == [(0, b"\xff{"), (2, b"\xff{")]


def test_replay_moves_repaired_messages_from_quarantine_to_stores(spark, storage):
    messages_df = messages(
        spark,
        payload("mail", "Tue, 30 Jan 2024 00:00:00 GMT"),
        payload("epoch", int(days_ago(20).timestamp())),
        payload(None),
        payload("vague", "soon"),
        payload("untitled", "Tue, 30 Jan 2024 00:00:00 GMT", title=None),
        b'{"id":"cut',
    )
    tables = ingest.load_dump(
        messages_df, Settings(storage, clock=REFERENCE_TIME, admit="valid")
    )
    replay_args = (
        tables.quarantine,
        tables.analytics,
        tables.hot,
        REFERENCE_TIME,
        days_ago(7),
    )
    quarantined_df = tables.quarantine.read()
    repair.replay_quarantine(*replay_args)
    # Restore the quarantine table to simulate the first run failing before its final step.
    tables.quarantine.overwrite(quarantined_df)
    outcomes_df = repair.replay_quarantine(*replay_args)

    assert values(
        outcomes_df.filter("outcome = 'kept'"), "msg_offset", "id", "remaining_errors"
    ) == [
        (3, "vague", ["bad:published"]),
        (4, "untitled", ["missing:title"]),
        (5, None, ["malformed"]),
    ]
    published_times = values(tables.analytics.read(), "msg_offset", "published")
    assert published_times == [(0, days_ago(1)), (1, days_ago(20)), (2, REFERENCE_TIME)]
    assert values(tables.hot.read(), "msg_offset") == [0, 2]
    unrepairable_payloads = values(messages_df.filter("msg_offset > 2"), "value")
    assert values(tables.quarantine.read(), "value") == unrepairable_payloads
