"""Queries that run the ingest pipeline on the topic and return the stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, struct, when

from newsloom.jobs.ingest import ArticleWriter, load_dump
from newsloom.jobs.maintenance import Compaction
from newsloom.jobs.repair import replay_quarantine
from newsloom.operators.parsing import parse_with_published_time
from newsloom.plans.common import (
    PARTITION_BY_DAY,
    CLOCK,
    HOT_CUTOFF,
    IMPORT_APPEND_COUNT,
    import_analytics_table,
    import_hot_table,
    build_ingest_settings,
    create_scratch_storage,
    with_outcome,
)
from newsloom.schemas import ARTICLE, ENRICHMENT, POSITION_COLUMNS
from newsloom.settings import Enrichment, Storage
from newsloom.sources.datasets import read_dataset
from newsloom.sources.warehouse import Warehouse
from newsloom.streaming.ingest import CellIngest, Ingest, RawHotIngest


def _run_ingest(
    spark: SparkSession, data_dir: str, storage: Storage, **choices
) -> ArticleWriter:
    ingest = Ingest(spark, build_ingest_settings(spark, data_dir, storage, **choices))
    ingest.run()
    return ingest.writer


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the analytics and hot tables, and return the union of both."""
    writer = _run_ingest(spark, data_dir, create_scratch_storage(spark))
    analytics, hot = (
        table.read().select(
            lit(store).alias("store"), *POSITION_COLUMNS, *ARTICLE.names
        )
        for store, table in (("analytics", writer.analytics), ("hot", writer.hot))
    )
    return analytics.unionByName(hot)


def live_hot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a hot table of raw string fields, and return that table."""
    ingest = RawHotIngest(
        spark, build_ingest_settings(spark, data_dir, create_scratch_storage(spark))
    )
    ingest.run()
    return ingest.read()


def stream_hot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the existing hot table, and return each row with its outcome."""
    storage = create_scratch_storage(spark)
    table = import_hot_table(Warehouse(spark, storage), data_dir)
    existing_ids = table.read("id")
    _run_ingest(spark, data_dir, storage, stores=("hot",))
    return with_outcome(table, existing_ids, written="arrived_at")


def stream_analytics_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to the analytics table; count existing and new rows per partition."""
    storage = create_scratch_storage(spark)
    table = import_analytics_table(Warehouse(spark, storage), data_dir)
    _run_ingest(spark, data_dir, storage, stores=("analytics",))
    return (
        table.read()
        .groupBy("day", "category")
        .agg(
            count("ingest_seq").alias("earlier_rows"),
            count("msg_offset").alias("appended_rows"),
            F.max("published").alias("last_published"),
        )
    )


def stream_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid articles and quarantine invalid ones; return both with any validation errors."""
    storage = create_scratch_storage(spark, partition_by=PARTITION_BY_DAY)
    writer = _run_ingest(spark, data_dir, storage, admit="valid", stores=("analytics",))
    columns = (*POSITION_COLUMNS, "id", "published")
    accepted = writer.analytics.read().select(
        *columns, lit("accepted").alias("status"), array().alias("errors")
    )
    quarantined = parse_with_published_time(writer.quarantine.read(), "id").select(
        *columns, lit("quarantined").alias("status"), "errors"
    )
    return accepted.unionByName(quarantined)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation, then repair and store the recoverable quarantined messages."""
    storage = create_scratch_storage(spark, partition_by=PARTITION_BY_DAY)
    writer = _run_ingest(spark, data_dir, storage, admit="valid")
    replayed = replay_quarantine(
        writer.quarantine, writer.analytics, writer.hot, CLOCK, HOT_CUTOFF
    )
    return replayed.select(
        *POSITION_COLUMNS, "id", "published", "errors", "remaining_errors", "outcome"
    )


def stream_enriched_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and store every well-formed message in the stream; return the enrichment columns."""
    writer = _run_ingest(
        spark,
        data_dir,
        create_scratch_storage(spark, partition_by=PARTITION_BY_DAY),
        admit="well_formed",
        stores=("analytics",),
        enrichment=Enrichment(enabled=True, dictionaries=data_dir),
    )
    return writer.analytics.read().select(*POSITION_COLUMNS, "id", *ENRICHMENT.names)


def cell_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the cell table from its write log, ingest the topic, and return retained versions."""
    ingest = CellIngest(
        spark, build_ingest_settings(spark, data_dir, create_scratch_storage(spark))
    )
    ingest.table.upsert(read_dataset(spark, data_dir, "article_cells"))
    ingest.run()
    return ingest.read()


def batch_store_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a topic dump into both stores as one batch, and return batch metrics and row counts."""
    settings = build_ingest_settings(
        spark, data_dir, create_scratch_storage(spark, partition_by=PARTITION_BY_DAY)
    )
    writer = load_dump(read_dataset(spark, data_dir, "raw_news"), settings)
    return writer.batch_log.read().select(
        "total_articles",
        "hot_count",
        writer.hot.read("id").agg(count("*")).scalar().alias("hot_rows"),
        writer.analytics.read().agg(count("*")).scalar().alias("analytics_count"),
        col("clock").alias("last_processed"),
    )


def compact_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the analytics table during a streaming append; count rows by origin and day."""
    storage = create_scratch_storage(spark, partition_by=PARTITION_BY_DAY)
    table = import_analytics_table(
        Warehouse(spark, storage), data_dir, IMPORT_APPEND_COUNT
    )
    compaction = Compaction(table)
    query = Ingest(
        spark, build_ingest_settings(spark, data_dir, storage, stores=("analytics",))
    ).start()
    try:
        compacted = compaction.rewrite()
        query.awaitTermination()
    finally:
        query.stop()
    compaction.commit(compacted)

    origin = when(col("ingest_seq").isNull(), "stream").otherwise("history")
    return (
        table.read()
        .groupBy(origin.alias("origin"), "day")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct(struct("ingest_seq", *POSITION_COLUMNS)).alias("messages"),
        )
    )
