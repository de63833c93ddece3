"""DuckDB reference SQL for the maintenance and repair queries."""

from newsloom.plans.common_sql import (
    ARTICLE_COLUMNS,
    CLOCK,
    COLD_CUTOFF,
    DAY,
    EXPECTED_HOT_CTE,
    MESSAGES_CTE,
    WARM_CUTOFF,
    tier_sql,
)

COMPACT_TABLE = f"""
SELECT * REPLACE (nullif(category, '') AS category), {DAY} AS day FROM article_history
"""

BATCH_RANGE = f"SELECT * FROM article_history WHERE {DAY} = DATE '2024-01-30'"

DAILY_MAINTENANCE = f"""
SELECT day, category, count(*) AS rows_before, count(*) AS rows_after,
    count(*) FILTER (day = DATE '2024-01-30') AS batch_rows
FROM ({COMPACT_TABLE}) GROUP BY day, category
"""

ANALYTICS_RETENTION_PURGE = (
    f"{COMPACT_TABLE} WHERE published IS NULL OR published >= {COLD_CUTOFF}"
)

HOT_CLEANUP = (
    f"SELECT * FROM hot_articles WHERE published IS NULL OR published >= {WARM_CUTOFF}"
)

EXPORT_TIERS = f"SELECT {tier_sql(CLOCK)} AS tier, {DAY} AS day, * FROM article_history"

TIER_ROLLOVER = f"""
SELECT ingest_seq, id, published, {tier_sql(f"{CLOCK} - to_hours(24)")} AS from_tier,
    {tier_sql(CLOCK)} AS to_tier, count(*) AS copies
FROM article_history WHERE from_tier <> to_tier GROUP BY ALL
"""

ARCHIVE_RESTORE = f"""
SELECT DISTINCT *, {tier_sql(CLOCK)} AS tier FROM article_history WHERE published < {WARM_CUTOFF}
"""

DROP_REPLAYED_ROWS = """
SELECT * REPLACE (nullif(category, '') AS category), count(*) - 1 AS copies_removed
FROM article_history GROUP BY ALL
"""

TOPIC_BACKFILL = f"""
WITH {MESSAGES_CTE},
firsts AS (
    SELECT msg_partition, msg_offset, {ARTICLE_COLUMNS} FROM typed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, published, title, description
        ORDER BY arrived_at, msg_partition, msg_offset
    ) = 1
)
SELECT * REPLACE (nullif(category, '') AS category) FROM firsts m
WHERE NOT EXISTS (
    SELECT 1 FROM article_history h
    WHERE h.id = m.id AND h.published IS NOT DISTINCT FROM m.published
        AND h.title IS NOT DISTINCT FROM m.title
        AND h.description IS NOT DISTINCT FROM m.description
)
"""

HOT_REPAIR = f"""
WITH {EXPECTED_HOT_CTE},
repairs AS (
    SELECT e.* EXCLUDE (ingest_seq, batch_id),
        CASE WHEN h.id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM expected e LEFT JOIN hot_articles h ON e.id = h.id
    WHERE h.id IS NULL OR e.processing_timestamp > coalesce(h.processing_timestamp, '-infinity')
)
SELECT * FROM repairs
UNION ALL SELECT *, 'kept' FROM hot_articles ANTI JOIN repairs USING (id)
"""

LEGACY_MIGRATE = f"""
WITH converted AS (
    SELECT id, source AS key, title, coalesce(summary, content) AS description, author, url,
        published_at AS published, category, {CLOCK} AS processing_timestamp, language,
        coalesce(tags, []) AS tags,
        title IS NULL OR description IS NULL OR url IS NULL OR published IS NULL
            OR language IS NULL AS invalid
    FROM legacy_articles
)
SELECT * EXCLUDE (invalid),
    CASE WHEN invalid THEN 'invalid'
        WHEN url = '' THEN 'migrated'
        WHEN url IN (SELECT url FROM article_history) THEN 'known'
        WHEN row_number() OVER (PARTITION BY url, invalid ORDER BY published DESC, id) > 1
            THEN 'superseded'
        ELSE 'migrated' END AS outcome
FROM converted
"""
