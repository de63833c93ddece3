"""DuckDB reference SQL for the ingest queries."""

from newsloom.plans.common_sql import (
    ARTICLE_COLUMNS,
    CLOCK,
    DAY,
    HOT_CUTOFF,
    ARRIVAL_ORDER_DESC,
    MESSAGES_CTE,
    enriched,
)
from newsloom.schemas import CONTENT_FIELDS, PAYLOAD_FIELDS

HOT_MESSAGES_CTE = f"""{MESSAGES_CTE},
hot AS (
    SELECT * FROM typed WHERE id IS NOT NULL AND published >= {HOT_CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
)"""

STREAM_INGEST = f"""
WITH {HOT_MESSAGES_CTE},
analytics AS (SELECT * REPLACE (nullif(category, '') AS category) FROM typed)
SELECT 'analytics' AS store, msg_partition, msg_offset, {ARTICLE_COLUMNS} FROM analytics
UNION ALL SELECT 'hot', msg_partition, msg_offset, {ARTICLE_COLUMNS} FROM hot
"""

LIVE_HOT_INGEST = f"""
WITH {MESSAGES_CTE}
SELECT key, {", ".join(PAYLOAD_FIELDS)}
FROM wire WHERE id IS NOT NULL AND published >= '2024-01-24T00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
"""

STREAM_HOT_UPSERT = f"""
WITH {HOT_MESSAGES_CTE}
SELECT {ARTICLE_COLUMNS},
    CASE WHEN id IN (SELECT id FROM hot_articles) THEN 'updated' ELSE 'inserted' END AS outcome
FROM hot
UNION ALL SELECT {ARTICLE_COLUMNS}, 'kept' FROM hot_articles ANTI JOIN hot USING (id)
"""

_APPENDED_CTE = f"""{MESSAGES_CTE},
appended AS (
    SELECT 'history' AS origin, published, category, [ingest_seq] AS message FROM article_history
    UNION ALL SELECT 'stream', published, category, [msg_partition, msg_offset] FROM typed
)"""

STREAM_ANALYTICS_APPEND = f"""
WITH {_APPENDED_CTE}
SELECT {DAY} AS day, nullif(category, '') AS category,
    count(*) FILTER (origin = 'history') AS earlier_rows,
    count(*) FILTER (origin = 'stream') AS appended_rows, max(published) AS last_published
FROM appended GROUP BY 1, 2
"""

COMPACT_DURING_INGEST = f"""
WITH {_APPENDED_CTE}
SELECT origin, {DAY} AS day, count(*) AS stored_rows, count(DISTINCT message) AS messages
FROM appended GROUP BY ALL
"""

STREAM_VALIDATED_INGEST = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, id, published,
    CASE WHEN len(errors) = 0 THEN 'accepted' ELSE 'quarantined' END AS status, errors
FROM typed
"""

STREAM_ENRICHED_INGEST = f"""
WITH {MESSAGES_CTE},
admitted AS (SELECT * FROM wire WHERE well_formed),
{enriched("admitted", "msg_partition, msg_offset")}
SELECT msg_partition, msg_offset, id, entities, sentiment, topics, keywords, readability_score
FROM enriched
"""

BATCH_STORE_WITH_METRICS = f"""
WITH {MESSAGES_CTE}
SELECT count(*) AS total_articles, count(*) FILTER (published >= {HOT_CUTOFF}) AS hot_count,
    count(DISTINCT id) FILTER (published >= {HOT_CUTOFF}) AS hot_rows,
    count(*) AS analytics_count, {CLOCK} AS last_processed
FROM typed
"""

CELL_STORE_INGEST = f"""
WITH {MESSAGES_CTE},
puts AS (
    SELECT id AS row_key, unnest({list(CONTENT_FIELDS)}) AS qualifier, arrived_at AS written_at,
        unnest([{", ".join(CONTENT_FIELDS)}]) AS cell_value, msg_partition, msg_offset
    FROM wire WHERE id IS NOT NULL
    UNION ALL BY NAME SELECT * FROM article_cells
),
versions AS (
    SELECT * FROM puts
    QUALIFY row_number() OVER (
        PARTITION BY row_key, qualifier, written_at
        ORDER BY msg_partition DESC, msg_offset DESC, put_id DESC
    ) = 1
)
SELECT row_key, qualifier,
    CAST(row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC) AS INTEGER)
        AS version_rank,
    written_at, cell_value
FROM versions QUALIFY version_rank <= 3
"""
