"""File-based storage for the retention tiers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.functions.labels import TIERS
from newsloom.operators.groups import anti_join
from newsloom.schemas import LINEAGE_COLUMNS, STORED_ARTICLE
from newsloom.scratch import cached
from newsloom.sources.table import Table

# Spark 4 ships the Avro format itself; only its short name needs the separate Avro package.
_FORMAT_CLASSES = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}


class TierStore:
    """One table per tier, partitioned by day: snappy Parquet, or ``archive_format`` for expired.

    The tiers share a commit log, so rows move between them atomically.
    """

    def __init__(self, spark: SparkSession, path: str, archive_format: str = "avro"):
        archive_format = _FORMAT_CLASSES.get(archive_format, archive_format)
        self.tables = {
            tier: Table(
                spark,
                path,
                STORED_ARTICLE,
                partition_by=["day"],
                file_format=archive_format if tier == "expired" else "parquet",
                compression="snappy",
                section=tier,
            )
            for tier in TIERS
        }
        self.log = self.tables["hot"].log

    def read(self, tiers: Sequence[str] = TIERS) -> DataFrame:
        """Read the given tiers from a single snapshot and add a ``tier`` column."""
        snapshot = self.log.snapshot()
        tier_dfs = [
            self.tables[tier].read(snapshot.section(tier)).withColumn("tier", lit(tier))
            for tier in tiers
        ]
        return reduce(DataFrame.unionByName, tier_dfs)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` not found in any tier, scanning only matching days."""
        with cached(df.select("day").distinct()) as days_df:
            scans = [
                table.read(table.folders_matching(days_df))
                for table in self.tables.values()
            ]
        return anti_join(df, reduce(DataFrame.unionByName, scans), LINEAGE_COLUMNS)
