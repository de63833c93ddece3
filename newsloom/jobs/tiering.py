"""Export, roll over and restore articles across the retention tiers."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from newsloom.functions.labels import TIERS
from newsloom.functions.times import utc_day
from newsloom.operators.inventory import with_tier
from newsloom.operators.parsing import published_since
from newsloom.schemas import (
    LINEAGE_COLUMNS,
    STORED_ARTICLE,
    STRING,
    conform_to_schema,
    record,
)
from newsloom.scratch import materialize
from newsloom.session import run_concurrently
from newsloom.settings import Retention
from newsloom.sources.table import Table
from newsloom.sources.tiers import TierStore

ARCHIVED_TIERS = ("cold", "expired")

_MOVED_ARTICLE = record(STORED_ARTICLE, from_tier=STRING, to_tier=STRING)


def export_to_tiers(
    articles: DataFrame,
    store: TierStore,
    as_of: datetime,
    retention: Retention,
    tiers: Sequence[str] = TIERS,
) -> None:
    """Write the articles that belong in ``tiers``, skipping those already stored in any tier."""
    df = conform_to_schema(
        articles.withColumn("day", utc_day(col("published"))), STORED_ARTICLE
    )
    if store.log.snapshot().folders:
        df = materialize(store.missing(df))
    predicates = _tier_ranges(as_of, retention)
    writes = [
        partial(store.tables[tier].stage, df.filter(predicates[tier])) for tier in tiers
    ]
    store.log.commit(add=chain(*run_concurrently(df.sparkSession, writes)))


def roll_over(store: TierStore, as_of: datetime, retention: Retention) -> DataFrame:
    """Move the rows that have aged out of their tier in a single commit.

    Only the day partitions up to each tier's cutoff are read and rewritten. A row may skip a tier
    after a long gap between runs. Returns the moved rows, read from their new folders, with
    ``from_tier`` and ``to_tier`` columns.
    """
    predicates = _tier_ranges(as_of, retention)
    removed, added = [], []
    moved_dfs = [conform_to_schema(store.tables["hot"].read([]), _MOVED_ARTICLE)]
    for source_tier, cutoff in retention.tier_limits(as_of).items():
        table = store.tables[source_tier]
        candidate_folders = table.folders_of_days(
            last=(cutoff - timedelta(microseconds=1)).date()
        )
        df = table.read(candidate_folders)
        target_tiers = (
            with_tier(df, as_of, retention).agg(collect_set("tier")).first()[0]
        )
        if set(target_tiers) <= {source_tier}:
            continue
        removed += candidate_folders
        for tier in target_tiers:
            folders = store.tables[tier].stage(df.filter(predicates[tier]))
            added += folders
            if tier != source_tier:
                tier_columns = {"from_tier": lit(source_tier), "to_tier": lit(tier)}
                moved_dfs.append(
                    store.tables[tier].read(folders).withColumns(tier_columns)
                )
    store.log.commit(add=added, remove=removed)
    return reduce(DataFrame.unionByName, moved_dfs)


def restore_archive(
    store: TierStore, target: Table, tiers: Sequence[str] = ARCHIVED_TIERS
) -> None:
    """Append the archived rows missing from ``target``, deduplicated on the lineage columns."""
    target.append(
        target.missing(store.read(tiers), LINEAGE_COLUMNS).dropDuplicates(
            list(LINEAGE_COLUMNS)
        )
    )


def _tier_ranges(as_of: datetime, retention: Retention) -> dict[str, Column]:
    """Return a range predicate on ``published`` for each tier, suitable for predicate pushdown."""
    hot, warm, cold = map(published_since, retention.tier_limits(as_of).values())
    return {
        "hot": hot,
        "warm": warm & ~hot,
        "cold": cold & ~warm,
        "expired": ~cold,
        "unknown": col("published").isNull(),
    }
