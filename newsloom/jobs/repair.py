"""Jobs that repair the stores after replays, outages and drift, and migrate the legacy hot table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    size,
    struct,
    when,
)

from newsloom.functions.times import utc_day
from newsloom.operators.groups import semi_join
from newsloom.operators.parsing import (
    parse_messages,
    published_since,
    cast_article_fields,
)
from newsloom.operators.reconciliation import (
    classify_legacy,
    deduplicate_versions,
    find_hot_repairs,
    find_new_versions,
)
from newsloom.operators.validation import (
    to_quarantine_rows,
    repair_messages,
    model_errors,
)
from newsloom.operators.versions import to_history
from newsloom.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    ARTICLE,
    LINEAGE_COLUMNS,
    POSITION_COLUMNS,
    STORED_ARTICLE,
    conform_to_schema,
)
from newsloom.scratch import materialize
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.table import Table


def drop_replayed_rows(table: Table) -> DataFrame:
    """Deduplicate stored messages, rewriting only the partitions that contain duplicates.

    Returns the lineage columns of each duplicated message, with ``copies_removed``.
    """
    duplicate_keys = materialize(
        table.read()
        .groupBy(*table.partition_by, *LINEAGE_COLUMNS)
        .agg((count("*") - 1).alias("copies_removed"))
        .filter(col("copies_removed") > 0)
    )
    if affected := table.folders_matching(duplicate_keys):
        table.replace(
            affected, table.read(affected).dropDuplicates(list(LINEAGE_COLUMNS))
        )
    return duplicate_keys.drop(*table.partition_by)


def backfill(table: Table, messages: DataFrame, clock: datetime) -> DataFrame:
    """Insert and return the article versions in ``messages`` that are missing from the table.

    Only the partitions for the messages' publication days are scanned.
    """
    articles = cast_article_fields(parse_messages(messages), clock).select(
        *ARRIVAL.names, *ARTICLE.names
    )
    candidates = materialize(deduplicate_versions(articles))
    days = candidates.select(utc_day(col("published")).alias("day"))
    staged_folders = table.stage(
        find_new_versions(candidates, table.read(table.folders_matching(days)))
    )
    table.log.commit(add=staged_folders)
    return table.read(staged_folders)


def repair_hot_table(table: KeyedTable, stored: DataFrame, cutoff: datetime) -> None:
    """Upsert the recent ``stored`` articles that are missing or stale in the hot table.

    Only repaired rows are written. Each is ordered just after the row it replaces, or by its own
    arrival if that is later, so a concurrently ingested message still takes precedence.
    """
    repairs = find_hot_repairs(
        table.read(), to_history(conform_to_schema(stored, STORED_ARTICLE)), cutoff
    )
    existing_arrival = struct(
        *[col("stored")[name].alias(name) for name in ARRIVAL_ORDER]
    )
    latest_arrival = greatest(struct(*ARRIVAL_ORDER), existing_arrival)
    ordering_columns = {name: latest_arrival[name] for name in ARRIVAL_ORDER}
    ordering_columns["revision"] = coalesce("stored.revision", lit(0)) + 1
    table.upsert_distinct(repairs.withColumns(ordering_columns))


def replay_quarantine(
    quarantine: Table,
    analytics: Table,
    hot: KeyedTable,
    clock: datetime,
    cutoff: datetime,
) -> DataFrame:
    """Repair quarantined messages and move those that pass validation into the stores.

    Returns every message as an article with its original ``errors``, the ``remaining_errors`` and
    the ``outcome``, ``replayed`` or ``kept``. The quarantine is updated last and store writes are
    idempotent, so an interrupted run can be retried.
    """
    folders = quarantine.folders()
    repaired = repair_messages(parse_messages(quarantine.read(folders)))
    is_valid = size("remaining_errors") == 0
    classified = materialize(
        cast_article_fields(
            repaired.withColumn("remaining_errors", model_errors()), clock
        )
        .withColumn("day", utc_day(col("published")))
        .withColumn("outcome", when(is_valid, "replayed").otherwise("kept"))
    )
    valid = classified.filter(is_valid)
    if not valid.isEmpty():
        _backfill_ids(analytics, valid)
        analytics.append(analytics.missing(valid, POSITION_COLUMNS))
        hot.upsert(valid.filter(published_since(cutoff)))
        quarantine.replace(
            folders, to_quarantine_rows(classified.filter(~is_valid), col("errors"))
        )
    return classified


def _backfill_ids(table: Table, repaired: DataFrame) -> None:
    """Backfill repaired ids for messages that were both stored with a null id and quarantined."""
    ids = repaired.select(*POSITION_COLUMNS, col("id").alias("mended_id")).distinct()
    candidates = table.read(table.folders_matching(repaired.select("day")))
    null_id_rows = semi_join(
        candidates.filter(col("id").isNull()), ids, POSITION_COLUMNS
    )
    if affected := table.folders_matching(null_id_rows):
        joined = table.read(affected).join(ids, list(POSITION_COLUMNS), "left")
        table.replace(affected, joined.withColumn("id", coalesce("id", "mended_id")))


def migrate_legacy(
    legacy: DataFrame,
    history: DataFrame,
    target: Table,
    rejected: Table,
    clock: datetime,
) -> DataFrame:
    """Idempotently append new legacy articles to ``target`` and invalid rows to ``rejected``.

    Returns every legacy row in the current schema with its ``outcome``.
    """
    classified = materialize(classify_legacy(legacy, history, clock))
    for table, outcome in ((rejected, "invalid"), (target, "migrated")):
        table.append(
            table.missing(classified.filter(col("outcome") == outcome), ["id"])
        )
    return classified
