"""The sketch-based reports stay within their stated error bounds."""

import pytest

from newsloom.plans.catalog import QUERIES
from newsloom.plans.common_sql import (
    CLOCK,
    DAY,
    IS_CONTENT_WORD,
    MESSAGES_CTE,
    TOKENS,
    tier_sql,
)
from tests.support import (
    days_ago,
    make_message,
    payload,
    collect_records,
    run_sql,
    stored,
    write_datasets,
)


def word(number):
    return "word" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="module", params=["odd", "sample", "beyond the sketches"])
def folder(request, datasets, tmp_path_factory):
    if request.param in datasets:
        return datasets[request.param]
    num_rows = 40_000
    return write_datasets(
        tmp_path_factory.mktemp("many"),
        article_history=[
            stored(
                n,
                str(n),
                url=str(n // 2),
                title=f"{word(num_rows + n)} {word(num_rows // (n + 1))}",
            )
            for n in range(num_rows)
        ],
        raw_news=[
            make_message(n, payload("a", days_ago(n * n % 997)))
            for n in range(num_rows)
        ],
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT ['day', 'tier', NULL, 'total'][grouping(tier, day) + 1], tier, day,
            count(*), count(DISTINCT id), count(DISTINCT url), count(DISTINCT author)
        FROM (SELECT *, {tier_sql(CLOCK)} AS tier, {DAY} AS day FROM article_history)
        GROUP BY ROLLUP (tier, day)
    """
    expected = [tuple(row.values()) for row in run_sql(folder, exact_sql).to_pylist()]
    estimates_df = QUERIES["approx_distinct_counts"](spark, folder)
    actual = [tuple(row.values()) for row in collect_records(estimates_df)]
    assert len(actual) == len(expected)
    assert {row[:4]: row[4:] for row in actual} == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in expected
    }


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = f"""
        WITH {MESSAGES_CTE}
        SELECT key, list((epoch_us(arrived_at) - epoch_us(published)) / 1e6) AS lags
        FROM typed WHERE published IS NOT NULL GROUP BY key
    """
    lags_by_key = {
        row["key"]: row["lags"] for row in run_sql(folder, exact_sql).to_pylist()
    }
    actual = collect_records(QUERIES["approx_lag_percentiles"](spark, folder))
    assert len(actual) == len(lags_by_key)
    for row in actual:
        lags = lags_by_key[row["key"]]
        assert (row["messages"], row["max_seconds"]) == (len(lags), max(lags))
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in lags
            assert (
                100 * sum(lag < estimate for lag in lags) / len(lags)
                <= percentile + 0.5
            )
            assert (
                100 * sum(lag <= estimate for lag in lags) / len(lags)
                >= percentile - 0.5
            )


def test_frequent_keywords_include_all_common_and_no_rare_words(spark, folder):
    exact_sql = f"""
        SELECT language, token, count(*) AS n,
            CAST(sum(n) OVER (PARTITION BY language) AS BIGINT) AS total
        FROM (SELECT language, unnest({TOKENS}) AS token FROM article_history)
        WHERE {IS_CONTENT_WORD} GROUP BY language, token
    """
    counts = {
        (row["language"], row["token"]): row
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    for row in collect_records(QUERIES["approx_frequent_keywords"](spark, folder)):
        expected = counts.pop((row["language"], row["keyword"]))
        assert row["total"] == expected["total"]
        assert expected["n"] >= 0.001 * expected["total"]
        assert abs(row["occurrences"] - expected["n"]) <= 0.001 * expected["total"]
    assert all(row["n"] < 0.002 * row["total"] for row in counts.values())
