"""Input datasets, each stored as a ``NAME.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.schemas import (
    ARTICLE,
    CELL,
    DOUBLE,
    HISTORY,
    INT,
    LEGACY_ARTICLE,
    LONG,
    MESSAGE,
    STRING,
    TIMESTAMP,
    record,
)

DATASETS = {
    "raw_news": MESSAGE,
    "article_history": HISTORY,
    "hot_articles": ARTICLE,
    "article_cells": CELL,
    "legacy_articles": LEGACY_ARTICLE,
    "lookup_requests": record(
        request_id=LONG, article_id=STRING, category=STRING, requested_at=TIMESTAMP
    ),
    "batch_log": record(
        batch_id=LONG,
        total_articles=LONG,
        hot_count=LONG,
        analytics_count=LONG,
        last_processed=TIMESTAMP,
        processing_time_ms=DOUBLE,
    ),
    "sentiment_labels": record(id=STRING, sentiment=STRING),
    "sentiment_lexicon": record(token=STRING, weight=INT),
    "topic_terms": record(token=STRING, topic=STRING),
    "stop_words": record(token=STRING),
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))
