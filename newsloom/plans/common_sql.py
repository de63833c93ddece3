"""DuckDB SQL fragments shared by the reference queries."""

from newsloom.schemas import ARTICLE, PAYLOAD_FIELDS, REQUIRED_FIELDS

CLOCK = "TIMESTAMPTZ '2024-01-31 00:00:00Z'"
HOT_CUTOFF = "TIMESTAMPTZ '2024-01-24 00:00:00Z'"
WARM_CUTOFF = "TIMESTAMPTZ '2024-01-01 00:00:00Z'"
COLD_CUTOFF = "TIMESTAMPTZ '2023-01-31 00:00:00Z'"

ARTICLE_COLUMNS = ", ".join(ARTICLE.names)
DAY = "CAST(timezone('UTC', published) AS DATE)"
ARRIVAL_ORDER_DESC = "arrived_at DESC, msg_partition DESC, msg_offset DESC"

TEXT = "coalesce(title, '') || ' ' || coalesce(description, '')"
TOKENS = rf"regexp_extract_all(lower({TEXT}), '\p{{L}}+')"
ENTITIES = (
    rf"list_sort(list_distinct(regexp_extract_all({TEXT}, "
    r"'\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)+')))"
)
CLEAN_TAGS = "list_distinct([lower(trim(t, ' ')) FOR t IN tags IF trim(t, ' ') <> ''])"
IS_CONTENT_WORD = "length(token) >= 4 AND token NOT IN (SELECT token FROM stop_words)"


def tier_sql(clock: str) -> str:
    return f"""CASE
        WHEN published IS NULL THEN 'unknown'
        WHEN published >= {clock} - to_hours(7 * 24) THEN 'hot'
        WHEN published >= {clock} - to_hours(30 * 24) THEN 'warm'
        WHEN published >= {clock} - to_hours(365 * 24) THEN 'cold'
        ELSE 'expired' END"""


def parse_timestamp_sql(text: str) -> str:
    date = r"\d{4}-\d{1,2}-\d{1,2}"
    time = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{date}') THEN {text} || ' 00:00:00Z'
        WHEN regexp_full_match({text}, '{date}{time}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{date}{time}(Z|[+-]\d\d:\d\d)') THEN {text}
        END AS TIMESTAMPTZ)"""


def parse_tags_sql(text: str) -> str:
    return f"""CASE
        WHEN coalesce(trim({text}, ' '), '') = '' THEN CAST([] AS VARCHAR[])
        WHEN json_type(TRY_CAST({text} AS JSON)) = 'ARRAY' THEN json_extract_string({text}, '$[*]')
        ELSE [trim(piece, ' ') FOR piece IN string_split({text}, ',')] END"""


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Build a SQL expression that lists the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{cases}] IF name IS NOT NULL]"


_FIELDS = ", ".join(
    f"texts[list_position(names, '{name}')] AS {name}" for name in PAYLOAD_FIELDS
)
_RULE_VIOLATIONS = matching_names_sql(
    {f"missing:{name}": f"{name} IS NULL" for name in REQUIRED_FIELDS}
    | {
        "bad:published": f"published IS NOT NULL AND {parse_timestamp_sql('published')} IS NULL"
    }
)

# ``wire`` holds each message's fields as strings; ``typed`` parses them to the article schema.
MESSAGES_CTE = f"""
decoded AS (
    SELECT msg_partition, msg_offset, arrived_at, key AS raw_key, value AS raw_value,
        decode(key, 'replace') AS key, TRY_CAST(decode(value, 'replace') AS JSON) AS body
    FROM raw_news
),
objects AS (
    SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS well_formed,
        list_reverse(json_keys(body)) AS names,
        list_reverse(json_extract_string(body, '$.*')) AS texts
    FROM decoded
),
wire AS (SELECT *, {_FIELDS} FROM objects),
checked AS (
    SELECT *, CASE WHEN well_formed THEN {_RULE_VIOLATIONS} ELSE ['malformed'] END AS errors FROM wire
),
typed AS (
    SELECT * REPLACE (
            {parse_timestamp_sql("published")} AS published,
            {parse_tags_sql("tags")} AS tags,
            {CLOCK} AS processing_timestamp
        ),
        {parse_timestamp_sql("processing_timestamp")} AS source_processing_timestamp
    FROM checked
)"""

STORED_CTE = "stored AS (SELECT DISTINCT * FROM article_history)"

LATEST_CTE = """latest AS (
    SELECT * FROM article_history WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq DESC) = 1
)"""

EXPECTED_HOT_CTE = f"""expected AS (
    SELECT * FROM article_history WHERE id IS NOT NULL AND published >= {HOT_CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq DESC) = 1
)"""


def enriched(source: str, key: str) -> str:
    """Build the ``enriched`` CTE with all enrichment columns for each row of ``source``.

    ``key`` must be unique in ``source``.
    """
    return f"""
tokens AS (SELECT {key}, unnest({TOKENS}) AS token FROM {source}),
sizes AS (
    SELECT {key}, CAST(sum(length(token)) AS BIGINT) AS letter_sum, count(*) AS word_count,
        count(weight) AS hit_count, CAST(sum(weight) AS BIGINT) AS weight_sum
    FROM tokens LEFT JOIN sentiment_lexicon USING (token) GROUP BY ALL
),
topic_lists AS (
    SELECT {key}, list(topic ORDER BY topic) AS topic_list
    FROM (
        SELECT {key}, topic FROM tokens JOIN (SELECT DISTINCT * FROM topic_terms) USING (token)
        GROUP BY ALL HAVING count(*) >= 3
    ) GROUP BY ALL
),
word_lists AS (
    SELECT {key}, list(token ORDER BY n DESC, token) AS word_list
    FROM (SELECT {key}, token, count(*) AS n FROM tokens WHERE {IS_CONTENT_WORD} GROUP BY ALL)
    GROUP BY ALL
),
enriched AS (
    SELECT {key}, id, {ENTITIES} AS entities,
        coalesce(hit_count, 0) AS hits, coalesce(weight_sum, 0) AS score,
        CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
            AS sentiment,
        coalesce(topic_list, []) AS topics, coalesce(word_list[1:5], []) AS keywords,
        coalesce(letter_sum, 0) AS letters, coalesce(word_count, 0) AS words,
        greatest(len(regexp_extract_all({TEXT}, '[.!?]+')), 1) AS sentences,
        4.71e0 * letter_sum / word_count + 0.5e0 * word_count / sentences - 21.43e0
            AS readability_score
    FROM {source}
    LEFT JOIN sizes USING ({key})
    LEFT JOIN topic_lists USING ({key})
    LEFT JOIN word_lists USING ({key})
)"""
