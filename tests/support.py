"""Helpers for building small test inputs and comparing results."""

import io
import json
import os
import uuid
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from newsloom.schemas import HISTORY, MESSAGE
from newsloom.settings import Source
from newsloom.sources.datasets import DATASETS, dataset_path

REFERENCE_TIME = datetime(2024, 1, 31, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def days_ago(days):
    return REFERENCE_TIME - timedelta(days=days)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_records(df):
    """Collect a DataFrame as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def write_datasets(folder, **tables):
    """Write every dataset as Parquet, using an empty table for any not provided."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), dataset_path(folder, name)
        )
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert dicts to a multiset of tuples, rounding floats to ten significant digits."""
    return Counter(tuple(map(_round_if_float, row.values())) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _normalize_type_name(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalize_type_name(arrow_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_executed_stages(spark, action):
    """Count the stages Spark executes for an action, excluding skipped stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(1 for stage in stages if stage and stage.numCompletedTasks)


def payload(article_id, published=REFERENCE_TIME, **overrides):
    """Return a valid article as JSON bytes, with ``overrides`` applied."""
    article = {
        "id": article_id,
        "title": f"Title of {article_id}",
        "description": "Some text.",
        "url": f"https://news.example/{article_id}",
        "published": (
            published.isoformat() if isinstance(published, datetime) else published
        ),
        "category": "science",
        "language": "en",
    }
    return json.dumps(article | overrides).encode()


def make_message(offset, value, *, key=b"feed", partition=0, arrived_at=None):
    """Build a message whose default arrival time increases with its offset."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "arrived_at": arrived_at or days_ago(1) + timedelta(seconds=offset),
        "key": key,
        "value": value,
    }


def stored(seq, article_id, published=REFERENCE_TIME, **overrides):
    """Build an article history row."""
    row = {"ingest_seq": seq, "batch_id": seq, "id": article_id, "published": published}
    return row | {"title": f"Version {seq}", "category": "science"} | overrides


def history(spark, *rows):
    return make_dataframe(spark, rows, HISTORY)


def messages(spark, *payloads):
    """Create a DataFrame with one message per payload and offsets starting at 0."""
    return make_dataframe(
        spark,
        [make_message(offset, value) for offset, value in enumerate(payloads)],
        MESSAGE,
    )


class FileBackedTopic:
    """A directory-backed topic where each ``send`` writes one file, read as one micro-batch."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.folder.mkdir()

    def send(self, *messages):
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / f"_{file_index:04d}.parquet"
        pq.write_table(make_arrow_table(messages, MESSAGE), temp_path)
        mtime = REFERENCE_TIME.timestamp() + file_index
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / temp_path.name[1:])

    def source(self, start_position="earliest"):
        options = {"maxFilesPerTrigger": "1"}
        return Source(
            str(self.folder), "parquet", start_position=start_position, options=options
        )
