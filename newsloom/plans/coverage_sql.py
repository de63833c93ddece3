"""DuckDB reference SQL for the coverage queries."""

from newsloom.plans.common_sql import (
    CLEAN_TAGS,
    LATEST_CTE,
    DAY,
    ENTITIES,
    HOT_CUTOFF,
    IS_CONTENT_WORD,
    TOKENS,
    WARM_CUTOFF,
    enriched,
)

_TAGGED_CTE = (
    f"{LATEST_CTE}, tagged AS (SELECT *, unnest({CLEAN_TAGS}) AS tag FROM latest)"
)

TAG_COUNTS = f"""
WITH {_TAGGED_CTE}
SELECT tag, count(*) AS articles, count(DISTINCT key) AS feeds, max(published) AS last_published
FROM tagged GROUP BY tag
"""

TRENDING_TAGS = f"""
WITH {_TAGGED_CTE},
counts AS (
    SELECT category, tag, count(*) FILTER (published >= {HOT_CUTOFF}) AS hot_count,
        count(*) FILTER (published < {HOT_CUTOFF} AND published >= {WARM_CUTOFF}) AS warm_count,
        hot_count / (warm_count + 1) AS lift
    FROM tagged GROUP BY category, tag
)
SELECT category,
    CAST(row_number() OVER (PARTITION BY category ORDER BY lift DESC, hot_count DESC, tag) AS INT)
        AS position,
    tag, hot_count, warm_count, lift
FROM counts WHERE hot_count > 0 QUALIFY position <= 20
"""

_SCORED_CTE = f"""{LATEST_CTE}, {enriched("latest", "ingest_seq")},
scored AS (SELECT key, published, category, entities, score FROM latest JOIN enriched USING (id))"""

DAILY_SENTIMENT = f"""
WITH {_SCORED_CTE}
SELECT {DAY} AS day, category, count(*) AS articles, count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative, count(*) FILTER (score = 0) AS neutral,
    avg(score) AS mean_score
FROM scored GROUP BY ALL
"""

ENTITY_COVERAGE = f"""
WITH {_SCORED_CTE}
SELECT entity, count(*) AS articles, count(DISTINCT key) AS feeds,
    min(published) AS first_published, max(published) AS last_published,
    count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative
FROM (SELECT *, unnest(entities) AS entity FROM scored) GROUP BY entity
"""

DISTINCTIVE_KEYWORDS = f"""
WITH {LATEST_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY language) AS corpus_size FROM latest),
terms AS (
    SELECT id, language, corpus_size, token AS keyword, count(*) AS occurrences
    FROM (SELECT *, unnest({TOKENS}) AS token FROM sized) WHERE {IS_CONTENT_WORD} GROUP BY ALL
),
weighted AS (
    SELECT id, keyword, occurrences,
        occurrences * ln((corpus_size + 1) / count(*) OVER (PARTITION BY language, keyword))
            AS weight
    FROM terms
)
SELECT * FROM weighted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY weight DESC, keyword) <= 5
"""

# Maps each id to the smallest id in its connected component. Expects an edge table
# ``links(a, b)`` with a self-loop for every id.
_CONNECTED_COMPONENTS_CTE = """
reach(id, relative) AS (
    SELECT a, b FROM links UNION SELECT a, relative FROM links JOIN reach ON id = b
),
roots AS (SELECT id, min(relative) AS root FROM reach GROUP BY id)"""

ARTICLE_IDENTITY_GROUPS = f"""
WITH RECURSIVE addresses AS (
    SELECT id, nullif(url, '') AS url FROM article_history WHERE id <> ''
    UNION SELECT id, nullif(url, '') FROM legacy_articles WHERE id <> ''
),
links AS (
    SELECT x.id AS a, y.id AS b FROM addresses x JOIN addresses y USING (url)
    UNION SELECT id, id FROM addresses
),
{_CONNECTED_COMPONENTS_CTE},
totals AS (
    SELECT root, count(DISTINCT id) AS group_size, count(DISTINCT url) AS group_urls
    FROM roots JOIN addresses USING (id) GROUP BY root
)
SELECT id, root AS group_id, group_size, group_urls FROM roots JOIN totals USING (root)
"""

STORY_THREADS = f"""
WITH RECURSIVE mentions AS (SELECT id, published, unnest({ENTITIES}) AS entity FROM hot_articles),
links AS (
    SELECT x.id AS a, y.id AS b FROM mentions x JOIN mentions y USING (entity)
    WHERE abs(epoch_us(x.published) - epoch_us(y.published)) <= 48 * 3600e6
    GROUP BY ALL HAVING count(*) >= 2
    UNION SELECT id, id FROM hot_articles
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id, root AS thread_id, count(*) OVER (PARTITION BY root) AS thread_size,
    min(published) OVER (PARTITION BY root) AS thread_start
FROM roots JOIN hot_articles USING (id)
"""
