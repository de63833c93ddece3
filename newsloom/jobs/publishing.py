"""Derived tables and exports for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.times import utc_day
from newsloom.learning.enricher import Enricher
from newsloom.operators.groups import semi_join, anti_join
from newsloom.operators.parsing import serialize_articles
from newsloom.operators.serving import rank_by_recency
from newsloom.schemas import LINEAGE_COLUMNS, STORED_ARTICLE, conform_to_schema
from newsloom.scratch import materialize
from newsloom.session import ensure_min_parallelism
from newsloom.settings import Enrichment
from newsloom.sources.table import Table
from newsloom.sources.topic import write_messages


def enrich_new_articles(stored: DataFrame, target: Table, config: Enrichment) -> None:
    """Deduplicate the stored messages, then enrich and append those missing from ``target``."""
    articles = conform_to_schema(stored, STORED_ARTICLE).withColumn(
        "day", utc_day(col("published"))
    )
    new_articles = target.missing(_deduplicate_messages(articles), LINEAGE_COLUMNS)
    target.append(Enricher(stored.sparkSession, config)(new_articles))


def _deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate on the lineage keys. When duplicates are few, only their text is shuffled."""
    duplicate_keys = materialize(
        df.groupBy(*LINEAGE_COLUMNS).count().filter(col("count") > 1)
    )
    deduplicated = semi_join(df, duplicate_keys, LINEAGE_COLUMNS).dropDuplicates(
        list(LINEAGE_COLUMNS)
    )
    return anti_join(ensure_min_parallelism(df), duplicate_keys, LINEAGE_COLUMNS).union(
        deduplicated
    )


def refresh_recent_view(hot: DataFrame, view: Table) -> None:
    """Overwrite the view with the hot articles, newest first.

    Its files use the same sort order, so readers can paginate by filtering on ``position``.
    """
    view.overwrite(rank_by_recency(hot))


def export_messages(articles: DataFrame, path: str, clock: datetime) -> None:
    """Write the articles to a new message folder that the ingest job can read."""
    write_messages(serialize_articles(articles), path, clock)
