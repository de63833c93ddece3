"""Article versioning operators for the append-only history and the cell log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from newsloom.functions.identity import differing_fields, fingerprint
from newsloom.functions.labels import parse_tags
from newsloom.functions.times import parse_time
from newsloom.operators.groups import last_per_key, top_per_key
from newsloom.operators.ordered import with_position_and_previous
from newsloom.schemas import ARRIVAL_ORDER, CONTENT_FIELDS, POSITION_COLUMNS


def to_history(stored: DataFrame) -> DataFrame:
    """Populate ``ingest_seq`` for every row of the analytics table.

    Only imported rows have a sequence number. It is replaced with a struct that uniquely
    identifies each message and sorts by arrival, imported rows first. The operators rely only on
    this uniqueness and ordering.
    """
    return stored.withColumn("ingest_seq", struct(*ARRIVAL_ORDER, "ingest_seq"))


def stored_messages(history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate history by ``ingest_seq``, leaving one row per message.

    Selects ``ingest_seq``, ``id`` and ``columns``, or all columns if none are given. Only these
    are shuffled, so derive any values needed from long text columns before calling this.
    """
    return _select_history_columns(history, columns).dropDuplicates(["ingest_seq"])


def get_current_articles(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each non-null id by arrival order.

    Selects ``ingest_seq``, ``id`` and ``columns``, or all columns if none are given.
    """
    return last_per_key(
        _select_history_columns(_drop_null_ids(history), columns),
        ["id"],
        ["ingest_seq"],
    )


def _select_history_columns(history: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return history.select("ingest_seq", "id", *columns) if columns else history


def _drop_null_ids(history: DataFrame) -> DataFrame:
    return history.filter(col("id").isNotNull())


def get_current_with_version_count(history: DataFrame) -> DataFrame:
    """Return the latest version of each article, with its version count in ``versions``."""
    counts = history.groupBy("id").agg(count_distinct("ingest_seq").alias("versions"))
    return (
        get_current_articles(history)
        .join(counts, "id")
        .select(*history.columns, "versions")
    )


def get_latest_versions(history: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` versions per article; ``version_rank`` is 1 for the newest.

    Ranking uses only ``id`` and ``ingest_seq``, so the text columns are shuffled only once.
    """
    version_keys = _drop_null_ids(history).select("id", "ingest_seq").distinct()
    ranks = top_per_key(
        version_keys, ["id"], [desc("ingest_seq")], limit, "version_rank"
    ).drop("id")
    ranked = stored_messages(history).join(ranks, "ingest_seq")
    return ranked.select("version_rank", *history.columns)


def compute_revision_changes(history: DataFrame) -> DataFrame:
    """Return the changed fields and a backdated flag for each version after an article's first.

    Descriptions are compared by hash to avoid shuffling long text.
    """
    hashed = _drop_null_ids(history).withColumn(
        "description", fingerprint(col("description"))
    )
    versions = stored_messages(hashed, *CONTENT_FIELDS).select(
        "id", "ingest_seq", struct("ingest_seq", *CONTENT_FIELDS).alias("content")
    )
    content = col("content")
    previous = col("previous")
    return (
        with_position_and_previous(versions, "id", ["ingest_seq"], carry="content")
        .filter(col("position") > 1)
        .select(
            "ingest_seq",
            "id",
            col("position").alias("version"),
            previous["ingest_seq"].alias("previous_seq"),
            differing_fields(content, previous, CONTENT_FIELDS).alias("changed_fields"),
            (content["published"] < previous["published"])
            .eqNullSafe(True)
            .alias("backdated"),
        )
    )


def get_latest_messages(parsed: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` messages per id, one per arrival time, with ``version_rank``.

    Messages with the same id and arrival time are deduplicated, keeping the highest position.
    Both steps drop rows before their shuffle, so ids with many versions or duplicates do not
    cause task skew.
    """
    deduplicated = last_per_key(
        _drop_null_ids(parsed), ["id", "arrived_at"], POSITION_COLUMNS
    )
    return top_per_key(
        deduplicated, ["id"], [desc("arrived_at")], limit, "version_rank"
    )


def messages_to_puts(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each message with an id into one put per content field, versioned by arrival.

    ``passthrough_columns`` are copied from the message to each of its puts.
    """
    cells = [
        struct(lit(name).alias("qualifier"), col(name).alias("cell_value"))
        for name in CONTENT_FIELDS
    ]
    return _drop_null_ids(parsed).select(
        col("id").alias("row_key"),
        col("arrived_at").alias("written_at"),
        *POSITION_COLUMNS,
        *passthrough_columns,
        inline(array(*cells)),
    )


def pivot_cells_to_articles(puts: DataFrame) -> DataFrame:
    """Pivot puts into one row per article, taking each field's latest value even if it is null."""

    def get_latest_value(field: str) -> Column:
        version = when(col("qualifier") == field, struct("written_at", "put_id"))
        return max_by("cell_value", version).alias(field)

    return (
        puts.groupBy(col("row_key").alias("id"))
        .agg(
            *map(get_latest_value, CONTENT_FIELDS),
            F.max("written_at").alias("last_written"),
        )
        .withColumn("published", parse_time(col("published")))
        .withColumn("tags", parse_tags(col("tags")))
    )
