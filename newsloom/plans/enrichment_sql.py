"""DuckDB reference SQL for the enrichment queries."""

from newsloom.functions.labels import CATEGORIES
from newsloom.plans.common_sql import STORED_CTE, enriched

_ENRICHED_SELECT = f"WITH {STORED_CTE}, {enriched('stored', 'ingest_seq')} FROM enriched SELECT ingest_seq, id"

EXTRACT_KEYWORDS = f"{_ENRICHED_SELECT}, keywords"
SCORE_SENTIMENT = f"{_ENRICHED_SELECT}, hits, score, sentiment"
ASSIGN_TOPICS = f"{_ENRICHED_SELECT}, topics"
EXTRACT_ENTITIES = f"{_ENRICHED_SELECT}, entities"
READABILITY = f"{_ENRICHED_SELECT}, letters, words, sentences, readability_score"
ENRICH_ARTICLES = (
    f"{_ENRICHED_SELECT}, entities, sentiment, topics, keywords, readability_score"
)

NORMALIZE_CATEGORY = f"""
WITH {STORED_CTE}
SELECT ingest_seq, id, category,
    CASE WHEN lower(trim(category, ' ')) IN {CATEGORIES} THEN lower(trim(category, ' '))
        WHEN category IS NOT NULL THEN 'other' END AS normalized_category
FROM stored
"""
