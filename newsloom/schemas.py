"""Schemas for messages, articles and the tables that store them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(StringType())
TIMESTAMP = TimestampType()


def record(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``columns``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing ones with null."""
    quoted = {name: f"`{name}`" for name in df.columns}
    types = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *[
            f"CAST({quoted.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in types.items()
        ]
    )


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it doesn't collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


# Messages are identified by partition and offset, and ordered by arrival time.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION_COLUMNS)

# JSON payload fields, all parsed as strings, and the subset required for a valid article.
PAYLOAD_FIELDS = (
    "id",
    "title",
    "description",
    "author",
    "url",
    "published",
    "category",
    "language",
    "tags",
    "processing_timestamp",
)
REQUIRED_FIELDS = ("id", "title", "description", "url", "published", "language")

# The fields that a correction can change.
CONTENT_FIELDS = PAYLOAD_FIELDS[1:-1]

MESSAGE_POSITION = record(**dict.fromkeys(POSITION_COLUMNS, LONG))
ARRIVAL = record(MESSAGE_POSITION, arrived_at=TIMESTAMP)
MESSAGE = record(ARRIVAL, key=BINARY, value=BINARY)
QUARANTINED_MESSAGE = record(MESSAGE, errors=STRING_ARRAY)
WIRE_ARTICLE = record(key=STRING, **dict.fromkeys(PAYLOAD_FIELDS, STRING))

ARTICLE = record(
    id=STRING,
    key=STRING,
    title=STRING,
    description=STRING,
    author=STRING,
    url=STRING,
    published=TIMESTAMP,
    category=STRING,
    processing_timestamp=TIMESTAMP,
    language=STRING,
    tags=STRING_ARRAY,
)
HISTORY = record(record(ingest_seq=LONG, batch_id=LONG), ARTICLE)

# Legacy schema of the hot table.
LEGACY_ARTICLE = record(
    id=STRING,
    title=STRING,
    content=STRING,
    summary=STRING,
    source=STRING,
    author=STRING,
    url=STRING,
    published_at=TIMESTAMP,
    category=STRING,
    language=STRING,
    tags=STRING_ARRAY,
)

# Imported rows have an ingest_seq, topic rows have a partition, offset and arrival time, and
# migrated rows have only an id. Stored rows with equal lineage columns are duplicates.
STORED_ARTICLE = record(HISTORY, ARRIVAL, day=DATE)
LINEAGE_COLUMNS = ("ingest_seq", *POSITION_COLUMNS, "id")

ENRICHMENT = record(
    entities=STRING_ARRAY,
    sentiment=STRING,
    topics=STRING_ARRAY,
    keywords=STRING_ARRAY,
    readability_score=DOUBLE,
)
ENRICHED_ARTICLE = record(STORED_ARTICLE, ENRICHMENT)

CELL = record(
    row_key=STRING,
    qualifier=STRING,
    written_at=TIMESTAMP,
    put_id=LONG,
    cell_value=STRING,
)

BATCH_METRICS = record(
    batch_id=LONG,
    total_articles=LONG,
    hot_count=LONG,
    analytics_count=LONG,
    last_processed=TIMESTAMP,
    processing_time_ms=DOUBLE,
    clock=TIMESTAMP,
)
