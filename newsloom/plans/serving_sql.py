"""DuckDB reference SQL for the serving queries."""

from newsloom.plans.common_sql import (
    CLOCK,
    LATEST_CTE,
    STORED_CTE,
    matching_names_sql,
    parse_tags_sql,
    parse_timestamp_sql,
)
from newsloom.schemas import CONTENT_FIELDS

HOT_SCAN = "SELECT * FROM hot_articles"

GET_ARTICLES = """
SELECT r.request_id, h.id IS NOT NULL AS found, h.*
FROM lookup_requests r
LEFT JOIN hot_articles h ON h.id = r.article_id AND (r.category IS NULL OR r.category = h.category)
"""

TIERED_LOOKUP = f"""
WITH {LATEST_CTE},
candidates AS (
    SELECT id, 'hot' AS store, title, url, category, published FROM hot_articles
    UNION ALL
    SELECT id, 'analytics', title, url, category, published
    FROM latest ANTI JOIN hot_articles USING (id)
)
SELECT request_id, article_id, coalesce(store, 'none') AS served_from,
    title, url, c.category, published
FROM lookup_requests r
LEFT JOIN candidates c ON c.id = r.article_id AND (r.category IS NULL OR r.category = c.category)
"""

LOOKUP_AS_OF = """
SELECT request_id, article_id, requested_at, ingest_seq, processing_timestamp, title
FROM lookup_requests
LEFT JOIN article_history ON id = article_id AND processing_timestamp <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY processing_timestamp DESC, ingest_seq DESC
) = 1
"""

RECENT_ARTICLES_VIEW = """
SELECT row_number() OVER (ORDER BY published DESC, id) AS position, *
FROM hot_articles WHERE published IS NOT NULL
"""

RECENT_ARTICLES = f"""
SELECT * REPLACE (CAST(position AS INTEGER) AS position)
FROM ({RECENT_ARTICLES_VIEW}) WHERE position <= 10
"""

RECENT_BY_CATEGORY = """
SELECT category, language,
    CAST(row_number() OVER (PARTITION BY category, language ORDER BY published DESC, id) AS INTEGER)
        AS position,
    id, title, url, published
FROM hot_articles WHERE published IS NOT NULL QUALIFY position <= 10
"""

UPSERT_LATEST = f"""
WITH {LATEST_CTE},
counts AS (SELECT id, count(DISTINCT ingest_seq) AS versions FROM article_history GROUP BY id)
SELECT latest.*, versions FROM latest JOIN counts USING (id)
"""

KEEP_VERSIONS = f"""
WITH {STORED_CTE}
SELECT CAST(row_number() OVER (PARTITION BY id ORDER BY ingest_seq DESC) AS INTEGER)
    AS version_rank, *
FROM stored WHERE id IS NOT NULL QUALIFY version_rank <= 3
"""

_CHANGED_FIELDS = matching_names_sql(
    {name: f"b.{name} IS DISTINCT FROM a.{name}" for name in CONTENT_FIELDS}
)

REVISION_CHANGES = f"""
WITH {STORED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq) AS version FROM stored
)
SELECT b.ingest_seq, b.id, b.version, a.ingest_seq AS previous_seq, {_CHANGED_FIELDS} AS changed_fields,
    coalesce(b.published < a.published, false) AS backdated
FROM numbered a JOIN numbered b ON b.id = a.id AND b.version = a.version + 1
"""

CELL_VERSIONS_TRIM = """
WITH versions AS (
    SELECT * FROM article_cells
    QUALIFY put_id = max(put_id) OVER (PARTITION BY row_key, qualifier, written_at)
)
SELECT row_key, qualifier,
    CAST(row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC) AS INTEGER)
        AS version_rank,
    written_at, put_id, cell_value
FROM versions QUALIFY version_rank <= 3
"""

_PIVOT_COLUMNS = ", ".join(
    f"max(cell_value) FILTER (qualifier = '{name}') AS {name}"
    for name in CONTENT_FIELDS
)

CELLS_TO_ARTICLES = f"""
WITH articles AS (
    SELECT row_key AS id, {_PIVOT_COLUMNS}, max(written_at) AS last_written
    FROM ({CELL_VERSIONS_TRIM}) WHERE version_rank = 1 GROUP BY row_key
)
SELECT * REPLACE ({parse_timestamp_sql("published")} AS published, {parse_tags_sql("tags")} AS tags) FROM articles
"""

HOT_WINDOW_HIT_RATE = f"""
WITH {LATEST_CTE},
asked AS (
    SELECT requested_at, published FROM ({LOOKUP_AS_OF})
    JOIN (SELECT DISTINCT ingest_seq, published FROM article_history) USING (ingest_seq)
    WHERE published IS NOT NULL
),
counted AS (
    SELECT hot_days,
        (SELECT count(*) FROM latest WHERE published >= {CLOCK} - to_hours(24 * hot_days))
            AS articles,
        (SELECT count(*) FROM asked WHERE published >= requested_at - to_hours(24 * hot_days))
            AS hits
    FROM unnest([1, 2, 3, 7, 14, 30, 90, 365]) AS windows(hot_days)
)
SELECT *, hits / nullif((SELECT count(*) FROM asked), 0) AS hit_rate FROM counted
"""
