"""Small edge-case datasets. All data, including the malformed payloads, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import REFERENCE_TIME, MICROSECOND, days_ago, make_message, payload

IDS = [
    "a",
    "A",
    "b",
    "",
    "é",
    "\U0001f4f0",
    "\uff21",
    "ticker",
    "ticker",
    "ticker",
    "c",
    "d",
    None,
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2044, 1, 31, tzinfo=UTC),
    *[
        days_ago(days) - micros * MICROSECOND
        for days in (0, 1, 2, 7, 8, 30, 365)
        for micros in (0, 1)
    ],
]
CATEGORIES = [
    None,
    "",
    "sports",
    " Sports ",
    "world/regional",
    "économie",
    "007",
    "a=b%2F*?[x]{y}",
    "__HIVE_DEFAULT_PARTITION__",
    "~tilde",
    "long" * 100,
]
TEXTS = [
    None,
    "",
    "  ",
    "123 456",
    "Anna Berg met Carl Dorn. Good, good GOOD!? bad",
    "Carl Dorn and Eva Falk: vote vote poll goal",
    "Anna Berg, Eva Falk and Carl Dorn\nsaid this goal, this goal, that goal...",
    "McAnna Berg\u00a0Group <p>Émile Zoé</p> cafe\u0301 \U0001f525",
    "Иван Петров сказал 'да' \"\\\" みろまれは",
    "\U00010428\U00010429\U0001042a \uff41\uff42\uff43\uff44 "
    "\U00010428\U00010429\U0001042a\U0001042b",
]
TAGS = [None, [], [None], ["x", " X ", "", None, "y"], ["y", "x"], ["\tx", "É"]]
URLS = [
    None,
    "",
    "https://news.example/",
    *[f"https://news.example/{n}" for n in range(30)],
]
FEEDS = [None, "", "wire", "Wire", "télé"]
LANGUAGES = [None, "", "en", "EN"]

TIME_TEXTS = [
    None,
    "",
    "2024-01-24",
    "2024-1-3",
    "2024-01-24T00:00:00",
    "2024-01-23T23:59:59.999999",
    "2024-01-24 08:00:00.5",
    "2024-01-24T05:00:00+09:00",
    "2024-01-23T20:00:00-05:00",
    "2024-01-30T12:00:00Z",
    "2024-02-30",
    "2024-01-30T25:00:00",
    "2024-01-30T10:00",
    "2024-01-30T10:00:00.1234567",
    " 2024-01-30",
    "2024-01-30\n",
    "2024",
    "Tue, 30 Jan 2024 10:00:00 GMT",
    1706608800,
]
TAG_TEXTS = [
    None,
    "",
    "  ",
    "x",
    " x ,,Y,",
    '["x", null]',
    "[x]",
    '["x"] y',
    ["x", 1],
    {"k": 1},
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"null",
    b"[]",
    b"{}",
    b'"text"',
    b'[{"id":"in-array"}]',
    b'{"id":"cut","title":"x',
    b'{"id":"trailing"} text',
    b'{"id":"one"}{"id":"two"}',
    b'{"id":"one"},{"id":"two"}',
    b"{'id':'single'}",
    b"\x1f\x8b\x08\xff",
    b'{"ID":"upper","id":"first","id":"last","title":true,"author":{"a": [1, null], "a": 2}}',
    b'\n{"id": 7, "id": null, "x\\"y": "\\\\", "": -1.5}\n',
]


def make_edge_case_datasets(seed=7):
    choice = random.Random(seed).choice

    def make_article(article_id):
        return {
            "id": article_id,
            "key": choice(FEEDS),
            "title": choice(TEXTS),
            "description": choice(TEXTS),
            "author": choice([None, "", "Anna Berg"]),
            "url": choice(URLS),
            "published": choice(TIMES),
            "category": choice(CATEGORIES),
            "processing_timestamp": choice(TIMES),
            "language": choice(LANGUAGES),
            "tags": choice(TAGS),
        }

    def to_legacy_schema(row):
        column_mapping = {
            "summary": "description",
            "source": "key",
            "published_at": "published",
        }
        return (
            row
            | {old: row[new] for old, new in column_mapping.items()}
            | {"content": choice(TEXTS)}
        )

    def to_payload(row):
        timestamps = {
            "published": choice(TIME_TEXTS),
            "processing_timestamp": choice(TIME_TEXTS),
        }
        return payload(row["id"], **row | timestamps | {"tags": choice(TAG_TEXTS)})

    ids = IDS + [f"n{index}" for index in range(20)]
    history = [
        make_article(choice(ids)) | {"ingest_seq": 3 * n, "batch_id": n // 5}
        for n in range(90)
    ]
    hot_by_id = {row["id"]: row for row in history[:70] if row["id"] is not None}
    hot_by_id |= {
        article_id: make_article(article_id)
        for article_id in ("by-hand", "a", "n1", "n2", "n3")
    }
    payloads = MALFORMED_PAYLOADS + [
        to_payload(make_article(choice(ids))) for _ in range(90)
    ]
    payloads += [
        payload(
            row["id"],
            row["published"],
            title=row["title"],
            description=row["description"],
        )
        for row in history[:10]
    ]
    arrival_times = [
        days_ago(4) + timedelta(hours=hours)
        for hours in (-30, -1, 0, 1, 2.5, 48, 49, 72)
    ]
    return {
        "raw_news": [
            make_message(
                index // 3,
                value,
                key=choice([None, b"", b"wire", "télé".encode()]),
                partition=index % 3,
                arrived_at=choice(arrival_times) + choice([0, 0, 1]) * MICROSECOND,
            )
            for index, value in enumerate(payloads + payloads[::4])
        ],
        "article_history": history + history[10:20] + history[10:12],
        "hot_articles": list(hot_by_id.values()),
        "legacy_articles": [
            to_legacy_schema(
                make_article(f"old{index}")
                | {"url": choice([*URLS[:4], "new", "newer"])}
            )
            for index in range(40)
        ],
        "article_cells": [
            {
                "put_id": put_id,
                "row_key": choice(["a", "A", "", "ticker", "ticker"]),
                "qualifier": choice(["title", "Title", "published", "tags", "note"]),
                "written_at": choice(TIMES[1:7]),
                "cell_value": choice(
                    [None, "", "2024-1-3", "x, y", '["x", null]', "soon"]
                ),
            }
            for put_id in range(150)
        ],
        "lookup_requests": [
            {
                "request_id": request_id,
                "article_id": choice([*ids, "unknown"]),
                "category": choice([None, None, *CATEGORIES[:4]]),
                "requested_at": choice(TIMES[1:]),
            }
            for request_id in range(120)
        ],
        "batch_log": [
            {
                "batch_id": choice(range(2, 22)),
                "total_articles": choice([0, 4, 5, 5]),
                "hot_count": 1,
                "analytics_count": 5,
                "last_processed": choice(
                    [REFERENCE_TIME, REFERENCE_TIME - MICROSECOND]
                ),
                "processing_time_ms": float(
                    choice([0, 5, 10000, 10000.5, -1, "nan", "inf"])
                ),
            }
            for _ in range(70)
        ],
        "sentiment_labels": [
            {
                "id": article_id,
                "sentiment": choice(
                    ["positive", "negative", "neutral", "unsure", None]
                ),
            }
            for article_id in [*filter(None, ids), "unknown"]
        ],
        "sentiment_lexicon": [
            {"token": token, "weight": weight}
            for token, weight in {
                "good": 1,
                "bad": -3,
                "vote": 0,
                "Goal": 3,
                "it's": 2,
            }.items()
        ],
        "topic_terms": [
            {"token": token, "topic": topic}
            for topic, tokens in {
                "politics": "vote poll vote",
                "sports": "goal vote",
            }.items()
            for token in tokens.split()
        ],
        "stop_words": [
            {"token": token} for token in ("this", "this", "That", "said ", "")
        ],
    }
