"""Queries that serve articles and their versions."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs.publishing import refresh_recent_view
from newsloom.operators import serving, versions
from newsloom.plans.common import CLOCK, import_hot_table, create_scratch_warehouse
from newsloom.schemas import ARTICLE
from newsloom.sources.datasets import read_dataset
from newsloom.sources.warehouse import MAX_VERSIONS


def hot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hot articles into the keyed table, and return a full table scan."""
    return import_hot_table(create_scratch_warehouse(spark), data_dir).read(
        *ARTICLE.names
    )


def get_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested article in the hot table by id and optional category."""
    requests = read_dataset(spark, data_dir, "lookup_requests")
    return serving.get_articles(requests, read_dataset(spark, data_dir, "hot_articles"))


def tiered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested article in the hot table, falling back to the analytics table."""
    return serving.tiered_lookup(
        read_dataset(spark, data_dir, "lookup_requests"),
        read_dataset(spark, data_dir, "hot_articles"),
        read_dataset(spark, data_dir, "article_history"),
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article version that was current as of each lookup's request time."""
    requests = read_dataset(spark, data_dir, "lookup_requests")
    return serving.get_versions_as_of(
        requests, read_dataset(spark, data_dir, "article_history")
    )


def hot_window_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hot table size and lookup hit rate for several hot window lengths."""
    requests = read_dataset(spark, data_dir, "lookup_requests")
    history = read_dataset(spark, data_dir, "article_history")
    return serving.compute_hit_rate_by_window(requests, history, CLOCK)


def recent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently published articles in the hot table."""
    return serving.get_most_recent(read_dataset(spark, data_dir, "hot_articles"))


def recent_articles_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a view of the hot table, numbered newest first for pagination."""
    view = create_scratch_warehouse(spark).recent_view()
    refresh_recent_view(read_dataset(spark, data_dir, "hot_articles"), view)
    return view.read()


def recent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently published articles per category and language."""
    group_columns = ["category", "language"]
    recent = serving.get_most_recent_per_group(
        read_dataset(spark, data_dir, "hot_articles"), group_columns
    )
    return recent.select(*group_columns, "position", "id", "title", "url", "published")


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each article with its version count."""
    return versions.get_current_with_version_count(
        read_dataset(spark, data_dir, "article_history")
    )


def keep_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three versions of each article."""
    return versions.get_latest_versions(
        read_dataset(spark, data_dir, "article_history"), MAX_VERSIONS
    )


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's changed fields and whether it backdated the publication time."""
    return versions.compute_revision_changes(
        read_dataset(spark, data_dir, "article_history")
    )


def cell_versions_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into a table that retains three versions per cell; return its rows."""
    table = create_scratch_warehouse(spark).cells()
    table.create_if_absent()
    table.upsert(read_dataset(spark, data_dir, "article_cells"))
    ranked_versions = table.read_ranked()
    return ranked_versions.select(
        *table.key, "version_rank", "written_at", "put_id", "cell_value"
    )


def cells_to_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest version of each cell into one row per article."""
    return versions.pivot_cells_to_articles(
        read_dataset(spark, data_dir, "article_cells")
    )
