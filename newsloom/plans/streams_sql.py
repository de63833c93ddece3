"""DuckDB SQL equivalents of the streaming queries."""

from newsloom.plans.common_sql import (
    CLEAN_TAGS,
    DAY,
    HOT_CUTOFF,
    ARRIVAL_ORDER_DESC,
    MESSAGES_CTE,
)

_VERSIONS_CTE = f"""{MESSAGES_CTE},
versions AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER_DESC}) AS INTEGER)
        AS version_rank
    FROM typed WHERE id IS NOT NULL
)"""

STREAM_STORAGE_METRICS = f"""
WITH {MESSAGES_CTE}
SELECT key, count(*) AS total_articles, count(*) FILTER (published >= {HOT_CUTOFF}) AS hot_count,
    count(*) FILTER (NOT well_formed) AS malformed_count,
    CAST(coalesce(sum(octet_length(raw_value)), 0) AS BIGINT) AS payload_bytes,
    max(arrived_at) AS last_arrival
FROM typed GROUP BY key
"""

STREAM_LATE_ARRIVALS = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(to_hours(1), arrived_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (published >= arrived_at - to_hours(168)) AS hot,
    count(*) FILTER (published < arrived_at - to_hours(168)) AS late,
    count(*) FILTER (published IS NULL) AS undated,
    count(*) FILTER (published > arrived_at) AS future
FROM typed GROUP BY ALL
"""

STREAM_FEED_ACTIVITY = f"""
WITH {MESSAGES_CTE},
gaps AS (
    SELECT key, arrived_at,
        arrived_at > lag(arrived_at) OVER (PARTITION BY key ORDER BY arrived_at) + to_minutes(60)
            AS after_gap
    FROM decoded WHERE key IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY key ORDER BY arrived_at) AS run
    FROM gaps
)
SELECT key, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS messages
FROM runs GROUP BY key, run
"""

STREAM_PARTITION_COUNTS = f"""
WITH {_VERSIONS_CTE}
SELECT {DAY} AS day, nullif(category, '') AS category, count(*) AS articles
FROM versions WHERE version_rank = 1 GROUP BY 1, 2
"""

STREAM_KEEP_VERSIONS = f"""
WITH {_VERSIONS_CTE}
SELECT id, version_rank, msg_partition, msg_offset, arrived_at, title, description, published
FROM versions WHERE version_rank <= 3
"""

STREAM_RECENT_ARTICLES = f"""
WITH {_VERSIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY published DESC, id) AS INTEGER) AS position,
    id, title, url, published
FROM versions WHERE version_rank = 1 AND published IS NOT NULL QUALIFY position <= 10
"""

STREAM_CLASSIFY_UPDATES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, m.id, m.published, h.published AS stored_published,
    CASE WHEN m.id IS NULL THEN 'no_id'
        WHEN h.id IS NULL THEN 'new'
        WHEN m.published < h.published THEN 'stale'
        WHEN (m.title, m.description, m.url, m.published)
            IS NOT DISTINCT FROM (h.title, h.description, h.url, h.published) THEN 'unchanged'
        ELSE 'correction' END AS kind
FROM typed m LEFT JOIN hot_articles h ON m.id = h.id
"""

STREAM_TAG_WINDOWS = f"""
WITH {MESSAGES_CTE},
tagged AS (SELECT id, arrived_at, unnest({CLEAN_TAGS}) AS tag FROM typed WHERE id IS NOT NULL),
windowed AS (
    SELECT id, tag,
        time_bucket(to_hours(6), arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM tagged
),
counts AS (SELECT window_start, tag, count(DISTINCT id) AS articles FROM windowed GROUP BY ALL)
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY articles DESC, tag) AS INTEGER)
        AS position,
    tag, articles
FROM counts QUALIFY position <= 10
"""
