"""The article message topic, backed by Kafka or a folder of Parquet files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    unhex,
)

from newsloom.functions.times import timestamp_literal
from newsloom.schemas import MESSAGE
from newsloom.settings import Source

_FOLDER_OPTIONS = {"recursiveFileLookup": "true"}


def open_topic(
    spark: SparkSession, source: Source, skip_list_path: str | None = None
) -> DataFrame:
    """Open the topic as a streaming DataFrame with the ``MESSAGE`` schema.

    ``skip_list_path`` points to a table written by :func:`record_files_to_skip`.
    """
    if source.format == "kafka":
        # A topic has far fewer partitions than a cluster has cores, so have Spark split them.
        num_cores = spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option("minPartitions", num_cores)
        return from_kafka(reader.options(**kafka_options(source)).load())
    reader = spark.readStream.schema(MESSAGE).options(
        **_FOLDER_OPTIONS | source.options
    )
    messages_df = reader.parquet(source.location)
    if skip_list_path is None:
        return messages_df
    with_file_df = messages_df.withColumn("file", _file_digest())
    return with_file_df.join(
        spark.read.parquet(skip_list_path), "file", "left_anti"
    ).drop("file")


def record_files_to_skip(spark: SparkSession, source: Source, path: str) -> str | None:
    """Write a table of the files a new consumer should skip, and return its ``path``.

    Starting from ``latest`` skips all existing files. No table is written for ``earliest``, or for
    Kafka, which handles starting offsets itself.
    """
    if source.format == "kafka" or source.start_position == "earliest":
        return None
    files_df = (
        spark.read.format("binaryFile").options(**_FOLDER_OPTIONS).load(source.location)
    )
    files_df.select(_file_digest().alias("file")).hint("rebalance").write.parquet(path)
    return path


def _file_digest() -> Column:
    return unhex(md5("_metadata.file_path"))


def kafka_options(source: Source) -> dict[str, str]:
    options = {
        "kafka.bootstrap.servers": source.location,
        "subscribe": source.topic,
        "startingOffsets": source.start_position,
    }
    if source.group_id:
        options["kafka.group.id"] = source.group_id
    return options | source.options


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``MESSAGE`` schema."""
    return kafka_df.select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        "key",
        "value",
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump or message folder as a batch DataFrame."""
    return spark.read.schema(MESSAGE).options(**_FOLDER_OPTIONS).parquet(path)


def write_messages(payloads_df: DataFrame, path: str, arrived_at: datetime) -> None:
    """Write ``key`` and ``value`` bytes to a new message folder, with a unique offset per row."""
    payloads_df.select(
        spark_partition_id().cast("long").alias("msg_partition"),
        monotonically_increasing_id().alias("msg_offset"),
        timestamp_literal(arrived_at).alias("arrived_at"),
        "key",
        "value",
    ).write.parquet(path, compression="zstd")
