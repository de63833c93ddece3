"""DuckDB reference SQL for the message queries."""

from newsloom.plans.common_sql import (
    ARTICLE_COLUMNS,
    HOT_CUTOFF,
    MESSAGES_CTE,
    parse_timestamp_sql,
)
from newsloom.schemas import PAYLOAD_FIELDS

PARSE_WIRE = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, key, {", ".join(PAYLOAD_FIELDS)} FROM wire
"""

TYPED_ARTICLES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, {ARTICLE_COLUMNS}, source_processing_timestamp FROM typed
"""

HOT_FILTER = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, key, id, title, category, published
FROM typed WHERE published >= {HOT_CUTOFF}
"""

HOT_FILTER_LEXICAL = f"{PARSE_WIRE} WHERE published >= '2024-01-24T00:00:00'"

HOT_RULE_AUDIT = f"""
WITH {MESSAGES_CTE},
timed AS (
    SELECT msg_partition, msg_offset, key, id, published AS published_text,
        {parse_timestamp_sql("published")} AS published
    FROM wire
)
SELECT *, coalesce(published_text >= '2024-01-24T00:00:00', false) AS hot_as_text,
    coalesce(published >= {HOT_CUTOFF}, false) AS hot_as_time
FROM timed WHERE hot_as_text <> hot_as_time
"""

QUARANTINE_MALFORMED = rf"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, arrived_at, raw_key AS key, raw_value AS value,
    CASE WHEN raw_value IS NULL THEN 'null'
        WHEN regexp_full_match(decode(raw_value, 'replace'), '[ \t\r\n]*') THEN 'empty'
        ELSE 'malformed' END AS reason
FROM objects WHERE NOT well_formed
"""

VALIDATE_ARTICLES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, key, id, errors, len(errors) = 0 AS valid FROM checked
"""

VALIDATION_ERRORS = f"""
WITH {MESSAGES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY key) AS sent FROM checked),
broken AS (SELECT key, sent, arrived_at, unnest(errors) AS error FROM counted)
SELECT key, error, count(*) AS messages, count(*) / max(sent) AS share,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM broken GROUP BY key, error
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE},
listed AS (
    SELECT key, arrived_at, names, unnest(list_distinct(names)) AS field,
        list_reverse(json_type(body, '$.*')) AS kinds
    FROM objects WHERE well_formed
)
SELECT key, field,
    CASE kinds[list_position(names, field)]
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    field IN {PAYLOAD_FIELDS} AS declared, count(*) AS messages, min(arrived_at) AS first_seen
FROM listed GROUP BY ALL
"""

TOPIC_PARTITION_HEALTH = """
SELECT *, last_offset - first_offset + 1 - messages AS missing_offsets,
    messages / sum(messages) OVER () AS share,
    (max(epoch_us(last_arrival)) OVER () - epoch_us(last_arrival)) / 1e6 AS seconds_behind
FROM (
    SELECT msg_partition, count(*) AS messages,
        CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        max(arrived_at) AS last_arrival
    FROM raw_news GROUP BY ALL
)
"""
