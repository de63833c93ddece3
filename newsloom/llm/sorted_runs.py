"""An append-only set of hashes, stored as sorted runs with tiered compaction."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.session import session_defaults
from newsloom.sources.files import NO_SIDECAR_FILES, SharedFolder

# Force bucketed scans and use their sort order, so merge joins don't shuffle or re-sort a run.
_MERGE_DEFAULTS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class SortedRuns:
    """The hashes seen in sequentially numbered batches, stored in the shared folder ``path``.

    A run is a Parquet table bucketed and sorted by ``hash``. Each batch adds a level-0 run, and
    ``fanout`` runs at one level are compacted into a single run at the next. Both the run count
    and write amplification therefore grow only logarithmically with the number of batches.

    The first batch fixes the number of ``buckets``, which defaults to the shuffle partition count.
    A manifest record per batch lists the active runs, so any later application can resume from it.
    The owner of the folder is responsible for deleting runs that are no longer referenced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = SharedFolder(spark, path)
        self._fanout = fanout
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Store and return the rows of ``batch`` whose ``hash`` is not in any earlier batch.

        ``hash`` must be binary, unique and non-null. Batch ids are consecutive, starting at 0.
        The call is idempotent: replaying a batch changes nothing and returns the same rows. Only
        the batch side of the join is shuffled.
        """
        record_name = f"batch-{batch_id}"
        if not self._folder.has_record(record_name):
            with session_defaults(self._spark, _MERGE_DEFAULTS):
                runs = self._compacted(self.runs_after(batch_id - 1))
                buckets = runs[0]["buckets"] if runs else self._buckets
                new_rows = batch.repartition(buckets, "hash")
                for run in runs:
                    new_rows = new_rows.join(
                        self.read(run).hint("merge"), "hash", "left_anti"
                    )
                runs.append(self._write(new_rows, level=0, buckets=buckets))
            self._folder.publish_record(record_name, {"runs": runs})
        batch_run = self.runs_after(batch_id)[-1]
        return self._spark.read.schema(batch.schema).parquet(self._path(batch_run))

    def runs_after(self, batch_id: int) -> list[dict]:
        """Return each run's ``folder``, ``level`` and ``buckets`` as of a batch, oldest first."""
        if batch_id < 0:
            return []
        if not self._folder.has_record(f"batch-{batch_id}"):
            raise ValueError(f"batch {batch_id} has not been added")
        return self._folder.read_record(f"batch-{batch_id}")["runs"]

    def read(self, run: dict) -> DataFrame:
        """Read a run's hashes via a short-lived table, as only the catalog can declare buckets."""
        table = _temp_table_name()
        self._spark.sql(
            f"CREATE TABLE {table} (hash BINARY) USING parquet CLUSTERED BY (hash) "
            f"SORTED BY (hash) INTO {run['buckets']} BUCKETS LOCATION :path",
            {"path": self._path(run)},
        )
        try:
            return self._spark.table(table).select(col("hash"))
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _compacted(self, runs: list[dict]) -> list[dict]:
        while (
            len(runs) >= self._fanout
            and runs[-self._fanout]["level"] == runs[-1]["level"]
        ):
            runs, to_compact = runs[: -self._fanout], runs[-self._fanout :]
            level = to_compact[0]["level"] + 1
            buckets = to_compact[0]["buckets"]
            hashes = self._spark.read.schema("hash binary").parquet(
                *map(self._path, to_compact)
            )
            runs.append(
                self._write(hashes.repartition(buckets, "hash"), level, buckets)
            )
        return runs

    def _write(self, df: DataFrame, level: int, buckets: int) -> dict:
        table = _temp_table_name()
        run = {
            "folder": f"level-{level}-{uuid.uuid4().hex}",
            "level": level,
            "buckets": buckets,
        }
        writer = df.write.format("parquet").options(
            path=self._path(run), **NO_SIDECAR_FILES
        )
        writer.bucketBy(buckets, "hash").sortBy("hash").saveAsTable(table)
        self._spark.sql(f"DROP TABLE {table}")
        return run

    def _path(self, run: dict) -> str:
        return f"{self._folder.path}/{run['folder']}"


def _temp_table_name() -> str:
    """Return a unique name for an external table, which can be dropped without deleting files."""
    return f"spark_catalog.default.newsloom_run_{uuid.uuid4().hex}"
