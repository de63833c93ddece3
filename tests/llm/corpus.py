"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random
import re
import string
from collections import Counter

from newsloom.schemas import LONG, STRING, record
from tests.support import make_dataframe, collect_records

DOCUMENT = record(doc_id=LONG, text=STRING)

# Names that the operators use for intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "doc hash set rows size found others first _key _found _value _salt _KEY_ a.b `c`".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowered(text):
    return (text or "").translate(_LOWER)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def prose(seed, n_words, vocabulary=5000):
    """Generate seeded random text with a period after roughly every ninth word."""
    rng = random.Random(seed)
    words = [
        f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.11)
        for _ in range(n_words)
    ]
    return " ".join(words).rstrip(".") + "."


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "?!"),
    (904, "ÉCOLE İstanbul K   \x00 \x1c 📰 新闻"),
    (905, "école i̇stanbul k   \x00 \x1c 📰 新闻"),
    (906, prose("repeated row", 40)),
    (906, prose("repeated row", 40)),
    (907, prose("shared id", 40)),
    (907, prose("shared id, other text", 40)),
    (None, prose("no id", 40)),
    (None, None),
    (-5, prose("negative id", 40)),
    (908, prose("very long", 200_000, vocabulary=50_000)),
    (909, "x" * 20_000),
]


def by_id(row):
    """Return a sort key that orders (id, ...) tuples by ID, nulls first."""
    return row[0] is not None, row[0] or 0


def documents(spark, rows, schema=DOCUMENT):
    """Build a multi-partition DataFrame from tuples, adding ``CONFLICTING_COLUMNS``."""
    passthrough_values = dict.fromkeys(CONFLICTING_COLUMNS, "carried")
    records = [dict(zip(schema.names, row)) | passthrough_values for row in rows]
    return make_dataframe(
        spark, records, record(schema, **dict.fromkeys(CONFLICTING_COLUMNS, STRING))
    ).coalesce(3)


def collect_results(df, *columns):
    """Assert ``CONFLICTING_COLUMNS`` are intact and collect ``columns`` as a Counter of tuples."""
    records = collect_records(df)
    assert set(CONFLICTING_COLUMNS) <= set(df.columns) and len(set(df.columns)) == len(
        df.columns
    )
    assert all(
        row[name] == "carried" for row in records for name in CONFLICTING_COLUMNS
    )
    return Counter(
        tuple(_to_hashable(row[name]) for name in columns) for row in records
    )


def _to_hashable(value):
    if isinstance(value, list | dict):
        return tuple(
            map(_to_hashable, value.values() if isinstance(value, dict) else value)
        )
    return value


def assert_same_rows(actual, expected):
    """Assert that two multisets of tuples are equal, truncating long values in the diff."""
    actual, expected = Counter(actual), Counter(expected)
    diff_preview = [
        [[str(value)[:80] for value in row] for row in list(rows)[:3]]
        for rows in (actual - expected, expected - actual)
    ]
    assert diff_preview == [[], []], "unexpected and missing rows"
