"""Test payload parsing and serialization. Malformed payloads are synthetic."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql.functions import col

from newsloom.functions.labels import parse_tags
from newsloom.functions.times import format_time, parse_foreign_time, parse_time
from newsloom.operators import parsing
from newsloom.plans.messages import wire_serialize
from newsloom.schemas import ARTICLE, STRING, record
from newsloom.sources.datasets import read_dataset
from tests.support import (
    REFERENCE_TIME,
    assert_same_rows,
    make_dataframe,
    messages,
    payload,
    collect_records,
    values,
)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def apply_to_texts(spark, column_fn, texts):
    df = make_dataframe(spark, [{"text": text} for text in texts], record(text=STRING))
    results = collect_records(df.withColumn("result", column_fn(col("text"))))
    return {row["text"]: row["result"] for row in results}


def test_payload_must_be_exactly_one_json_object(spark):
    expected = {
        b'{"id":"a"}': (True, "a"),
        b' {"id": 5, "extra": 1}\n': (True, "5"),
        b'{"id": ["x", {"y": true}]}': (True, '["x",{"y":true}]'),
        b'{"id":"first","id":"last"}': (True, "last"),
        b'{"ID":"upper"}': (True, None),
        b'{"id":"bad \xff byte"}': (True, "bad � byte"),
        b'{"id":"a"} trailing': (False, None),
        b'{"id":"a"},null': (False, None),
        b'{"id":"a"},null] more': (False, None),
        b'{"id":"a"},{}] more': (False, None),
        b'{"id":"cut","title":"x': (False, None),
        b'[{"id":"a"}]': (False, None),
        b"null": (False, None),
        b"": (False, None),
        None: (False, None),
    }
    parsed = collect_records(parsing.parse_messages(messages(spark, *expected)))
    assert {
        row["raw_value"]: (row["well_formed"], row["id"]) for row in parsed
    } == expected


def test_parse_time_accepts_only_iso_timestamps(spark):
    expected = {
        "2024-1-3": utc(2024, 1, 3),
        "2024-01-03 04:05:06.7": utc(2024, 1, 3, 4, 5, 6, 700_000),
        "2024-01-03T04:05:06+09:00": utc(2024, 1, 2, 19, 5, 6),
        "1500-03-01T00:00:00Z": utc(1500, 3, 1),
        "2023-02-29": None,
        "2024-01-03T04:05": None,
        "2024-01-03T04:05:06 UTC": None,
        "1704254706": None,
        "now": None,
    }
    assert apply_to_texts(spark, parse_time, expected) == expected


def test_non_iso_timestamps_are_parsed_only_when_unambiguous(spark):
    expected = {
        "Sun, 21 Jan 2024 04:58:00 GMT": utc(2024, 1, 21, 4, 58),
        "1 Feb 2024 00:30:00 +0100": utc(2024, 1, 31, 23, 30),
        "1705795200": utc(2024, 1, 21),
        "1705795200500": utc(2024, 1, 21, 0, 0, 0, 500_000),
        "Fri, 30 Feb 2024 00:00:00 GMT": None,
        "Fri, 02 Foo 2024 25:00:00 GMT": None,
        "01/02/2024 11:13": None,
        "20240121": None,
        "2024-01-21": None,
        None: None,
    }
    assert apply_to_texts(spark, parse_foreign_time, expected) == expected


def test_format_time_includes_microseconds_only_when_nonzero(spark):
    texts = [
        "2024-01-03T04:05:06",
        "2024-01-03T04:05:06.700000",
        "1969-12-31T23:59:59.999999",
    ]
    formatted = apply_to_texts(spark, lambda text: format_time(parse_time(text)), texts)
    assert formatted == {text: text for text in texts}


def test_parse_tags_accepts_json_array_or_comma_separated_string(spark):
    expected = {
        '["x", null, 1]': ["x", None, "1"],
        " x ,,y": ["x", "", "y"],
        "[x]": ["[x]"],
        "  ": [],
        None: [],
    }
    assert apply_to_texts(spark, parse_tags, expected) == expected


def test_generated_ids_depend_only_on_url_and_timestamp(spark):
    messages_df = messages(
        spark,
        payload("given"),
        payload(None, url="u"),
        payload("", url="u", title="Corrected"),
        payload(None, url="u", published=None),
        payload(None, url="u", published=""),
        payload(None, url=""),
        payload(None, url=""),
    )

    def get_assigned_ids(df):
        assigned_df = parsing.assign_missing_ids(parsing.parse_messages(df))
        return [row["id"] for row in collect_records(assigned_df.orderBy("msg_offset"))]

    existing_id, *generated_ids = get_assigned_ids(messages_df)
    assert existing_id == "given"
    assert generated_ids[0] == generated_ids[1] and len(set(generated_ids)) == 5
    assert all(str(uuid.UUID(article_id)) == article_id for article_id in generated_ids)
    assert (
        get_assigned_ids(messages_df.filter("msg_offset > 2").repartition(3))
        == generated_ids[2:]
    )


def test_article_serialization_round_trips(spark, datasets):
    articles_df = read_dataset(spark, datasets["odd"], "hot_articles")
    serialized_df = parsing.serialize_articles(articles_df)
    typed_df = parsing.cast_article_fields(
        parsing.parse_messages(serialized_df), REFERENCE_TIME
    )
    round_trip_df = typed_df.withColumn(
        "processing_timestamp", col("source_processing_timestamp")
    )
    expected = [
        row | {"tags": row["tags"] or []} for row in collect_records(articles_df)
    ]
    assert_same_rows(collect_records(round_trip_df.select(*ARTICLE.names)), expected)


def test_exported_messages_are_standard_json(spark, datasets):
    hot_df = read_dataset(spark, datasets["odd"], "hot_articles")
    articles_by_id = {row["id"]: row for row in collect_records(hot_df)}
    exported = collect_records(wire_serialize(spark, datasets["odd"]))
    assert len(exported) == len(articles_by_id)
    for row in exported:
        expected = articles_by_id[row["id"]] | {
            "tags": articles_by_id[row["id"]]["tags"] or []
        }
        assert row["key"] == expected.pop("key")
        for column in ("published", "processing_timestamp"):
            expected[column] = (
                expected[column] and expected[column].replace(tzinfo=None).isoformat()
            )
        assert dict.fromkeys(expected) | json.loads(row["value"]) == expected
        assert row["published_text"] == expected["published"]


def test_numbers_with_fraction_or_exponent_are_formatted_as_doubles(spark):
    messages_df = messages(
        spark, b'{"id": 12, "title": 1.50, "url": 1e3, "published": 1706608800.5}'
    )
    parsed = values(
        parsing.parse_messages(messages_df), "id", "title", "url", "published"
    )
    assert parsed == [("12", "1.5", "1000.0", "1.7066088005E9")]
