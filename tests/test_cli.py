"""End-to-end tests for operating the news store through the CLI."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from newsloom import cli
from newsloom.operators import serving
from newsloom.settings import Connectors
from newsloom.sources.datasets import DATASETS
from tests.support import (
    REFERENCE_TIME,
    days_ago,
    make_dataframe,
    history,
    make_message,
    payload,
    stored,
    values,
)


@pytest.fixture
def config(tmp_path, topic, datasets):
    config_path = tmp_path / "newsloom.toml"
    config_path.write_text(f"""
        clock = 2024-01-31T00:00:00Z
        storage.warehouse = "{tmp_path}/warehouse"
        source = {{ format = "parquet", location = "{topic.folder}", start_position = "earliest" }}
        enrichment = {{ enabled = true, dictionaries = "{datasets["odd"]}" }}
        """)
    return str(config_path)


@pytest.fixture
def run(spark, config, tmp_path_factory, monkeypatch):
    """Provide a function that runs a CLI command in the test Spark session and returns its output rows."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        assert (
            cli.main(
                [*map(str, args), "--config", config, "--output", str(output_path)]
            )
            == 0
        )
        return pq.read_table(output_path).to_pylist() if output_path.exists() else None

    return run_command


@pytest.fixture
def ingested(run, topic):
    topic.send(
        make_message(0, payload("a", days_ago(1))),
        make_message(1, payload("old", days_ago(360))),
    )
    topic.send(
        make_message(2, payload("a", days_ago(1), title="Good")),
        make_message(3, payload("b")),
    )
    run("ingest", "--once")


def test_cell_table_persists_across_ingest_runs(run, topic, capsys):
    for offsets in ([3, 0], [2, 1]):
        topic.send(*[make_message(n, payload("a", title=f"Take {n}")) for n in offsets])
        run("ingest-cells", "--once")
    titles = [
        row["cell_value"] for row in run("cells", "a") if row["qualifier"] == "title"
    ]
    assert titles == ["Take 1", "Take 2", "Take 3"]
    assert [
        (row["title"], row["published"]) for row in run("cells", "a", "--latest")
    ] == [("Take 3", REFERENCE_TIME.replace(tzinfo=None))]
    run("unused")
    assert "/cells/data/" in capsys.readouterr().out


def test_query_runs_on_dataset_directory(run, data_dir):
    assert len(run("query", "recent_articles", data_dir)) == 10


def test_prints_rows_when_no_output_path_is_given(spark, data_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    assert cli.main(["query", "tier_counts", data_dir]) == 0
    assert "stored_rows" in capsys.readouterr().out


@pytest.fixture
def catalog(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE theirs LOCATION '{tmp_path}/theirs'")
    yield Connectors("theirs.articles", "parquet", hot_table="theirs.hot")
    spark.sql("DROP NAMESPACE theirs CASCADE")


def test_hit_rate_uses_article_version_as_of_request_time(spark):
    history_df = history(
        spark,
        stored(1, "a", days_ago(20), processing_timestamp=days_ago(5)),
        stored(2, "a", days_ago(2), processing_timestamp=days_ago(2)),
    )
    request_rows = [
        {"request_id": n, "article_id": "a", "requested_at": days_ago(n)}
        for n in (9, 4, 1)
    ]
    requests_df = make_dataframe(spark, request_rows, DATASETS["lookup_requests"])
    hit_rates_df = serving.compute_hit_rate_by_window(
        requests_df, history_df, REFERENCE_TIME, [1, 30]
    )
    assert values(hit_rates_df, *hit_rates_df.columns) == [
        (1, 0, 1, 0.5),
        (30, 1, 2, 1.0),
    ]


def test_keyboard_interrupt_stops_stream(spark, config, monkeypatch):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setattr("newsloom.streaming.consumer.sleep", raise_interrupt)
    assert cli.main(["ingest", "--config", config]) == cli.INTERRUPTED
    assert spark.streams.active == []
