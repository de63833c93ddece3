"""DuckDB reference SQL for the inventory queries."""

from newsloom.plans.common_sql import (
    CLOCK,
    DAY,
    EXPECTED_HOT_CTE,
    HOT_CUTOFF,
    matching_names_sql,
    tier_sql,
)
from newsloom.schemas import CONTENT_FIELDS

PARTITION_SUMMARY = f"""
SELECT {DAY} AS day, nullif(category, '') AS category, count(*) AS stored_rows,
    count(DISTINCT id) AS articles, count(DISTINCT batch_id) AS batches,
    CAST(sum(coalesce(strlen(title), 0) + coalesce(strlen(description), 0)) AS BIGINT) AS text_bytes
FROM article_history GROUP BY 1, 2
"""

ASSIGN_TIER = f"""
SELECT DISTINCT ingest_seq, id, published, {tier_sql(CLOCK)} AS tier FROM article_history
"""

TIER_COUNTS = f"""
SELECT CASE grouping(tier, category) WHEN 0 THEN 'category' WHEN 1 THEN 'tier' ELSE 'total' END
        AS level,
    tier, category, count(*) AS stored_rows, count(DISTINCT id) AS articles,
    min(published) AS first_published, max(published) AS last_published
FROM (SELECT *, {tier_sql(CLOCK)} AS tier FROM article_history) GROUP BY ROLLUP (tier, category)
"""

BATCH_AUDIT = """
WITH logged AS (
    SELECT batch_id, count(*) AS log_rows, max(total_articles) AS logged_articles
    FROM (SELECT DISTINCT * FROM batch_log) GROUP BY batch_id
),
kept AS (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT ingest_seq) AS message_count
    FROM article_history GROUP BY batch_id
)
SELECT batch_id, coalesce(log_rows, 0) AS attempts, logged_articles,
    coalesce(row_count, 0) AS stored_rows, coalesce(message_count, 0) AS stored_messages,
    CASE WHEN attempts = 0 THEN 'unlogged'
        WHEN logged_articles > 0 AND stored_rows = 0 THEN 'lost'
        WHEN stored_messages <> logged_articles THEN 'count_mismatch'
        WHEN stored_rows > stored_messages THEN 'replayed'
        ELSE 'ok' END AS status
FROM logged FULL JOIN kept USING (batch_id)
"""

BATCH_THROUGHPUT = """
WITH usable AS (
    SELECT DISTINCT *, CAST(timezone('UTC', last_processed) AS DATE) AS day
    FROM batch_log WHERE processing_time_ms >= 0 AND isfinite(processing_time_ms)
),
placed AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY day ORDER BY processing_time_ms)
        >= 95 * count(*) OVER (PARTITION BY day) AS covers_95
    FROM usable
)
SELECT day, count(*) AS attempts, count(DISTINCT batch_id) AS batches,
    CAST(sum(total_articles) AS BIGINT) AS total_articles,
    CAST(sum(hot_count) AS BIGINT) AS hot_count,
    CAST(sum(analytics_count) AS BIGINT) AS analytics_count,
    count(*) FILTER (processing_time_ms > 10000) AS slow_attempts,
    min(processing_time_ms) FILTER (covers_95) AS p95_ms,
    1000 * sum(total_articles) / nullif(sum(processing_time_ms), 0) AS articles_per_second
FROM placed GROUP BY day
"""

_MISMATCHED_FIELDS = matching_names_sql(
    {name: f"e.{name} IS DISTINCT FROM h.{name}" for name in ("key", *CONTENT_FIELDS)}
    | {"tags": "coalesce(e.tags, []) IS DISTINCT FROM coalesce(h.tags, [])"}
)

STORE_RECONCILIATION = f"""
WITH {EXPECTED_HOT_CTE},
compared AS (
    SELECT coalesce(e.id, h.id) AS id,
        CASE WHEN h.id IS NULL THEN 'missing_in_hot' WHEN e.id IS NULL THEN 'only_in_hot'
            ELSE 'differs' END AS status,
        CASE WHEN e.id = h.id THEN {_MISMATCHED_FIELDS} ELSE [] END AS differing_fields, ingest_seq
    FROM expected e
    FULL JOIN (SELECT * FROM hot_articles WHERE published >= {HOT_CUTOFF}) h ON e.id = h.id
)
SELECT * FROM compared WHERE status <> 'differs' OR len(differing_fields) > 0
"""
