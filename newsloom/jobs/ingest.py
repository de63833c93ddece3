"""Message write path shared by streaming ingestion and bulk loads."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, size, when

from newsloom.functions.times import timestamp_literal
from newsloom.jobs.maintenance import compact
from newsloom.learning.enricher import Enricher
from newsloom.operators.parsing import (
    parse_messages,
    published_since,
    cast_article_fields,
)
from newsloom.operators.validation import (
    to_quarantine_rows,
    find_malformed_messages,
    model_errors,
    syntax_errors,
)
from newsloom.schemas import (
    POSITION_COLUMNS,
    STORED_ARTICLE,
    STRING_ARRAY,
    conform_to_schema,
)
from newsloom.scratch import cached, materialize
from newsloom.session import run_concurrently, ensure_min_parallelism
from newsloom.settings import Settings
from newsloom.sources.commits import BatchMark
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.stores import open_analytics, open_hot
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ArticleWriter:
    """Writes messages to the analytics table, the hot table, the quarantine and the batch log.

    Every accepted message is appended to the analytics table, and the recent ones are also
    upserted into the hot table. Rejected messages are quarantined, as are recent ones that have
    no id to use as the upsert key. Write errors propagate to the caller.

    While ``purge_is_due`` returns true, upserts drop expired rows from the hot buckets they
    rewrite, so the purge does not have to rewrite those buckets again.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        purge_is_due: Callable[[], bool] = lambda: False,
    ):
        self._spark = spark
        self._purge_is_due = purge_is_due
        self._settings = settings
        self._enrich = Enricher(spark, settings.enrichment)
        warehouse = Warehouse(spark, settings.storage)
        self.analytics = open_analytics(spark, settings)
        self.hot = open_hot(spark, settings)
        self.quarantine = warehouse.quarantine()
        self.batch_log = warehouse.batch_log()
        self.analytics.create_if_absent()
        self.hot.create_if_absent()

    def write(
        self, messages: DataFrame, clock: datetime, cutoff: datetime, mark: BatchMark
    ) -> None:
        """Write one micro-batch, skipping tables that have already committed ``mark``."""
        started = time.monotonic()
        with cached(
            self._route(ensure_min_parallelism(messages), clock, cutoff, mark)
        ) as batch:
            counts = _count_routed_rows(batch)
            if counts["total_articles"] == 0:
                return
            self._store(counts, batch, batch, mark)
        self._log(counts, clock, mark, 1000 * (time.monotonic() - started))

    def load(self, messages: DataFrame, clock: datetime, cutoff: datetime) -> None:
        """Bulk load a dump of any size.

        Nothing is cached. One pass materializes the messages routed to the hot table or the
        quarantine, and another streams the dump into the analytics table.
        """
        started = time.monotonic()
        routed = self._route(ensure_min_parallelism(messages), clock, cutoff, None)
        hot_or_rejected = materialize(
            routed.filter(col("hot") | col("errors").isNotNull())
        )
        counts = _count_routed_rows(hot_or_rejected)
        remaining_count = messages.count() - counts["total_articles"]
        counts["total_articles"] += remaining_count
        counts["analytics_count"] += (
            remaining_count if "analytics" in self._settings.stores else 0
        )
        self._store(counts, routed, hot_or_rejected, None)
        self._log(counts, clock, None, 1000 * (time.monotonic() - started))

    def compact(self) -> None:
        """Compact small files in the warehouse tables."""
        for table in (self.analytics, self.quarantine, self.batch_log):
            if isinstance(table, Table):
                compact(table, self._settings.storage.file_bytes)

    def _store(
        self,
        counts: dict[str, int],
        routed: DataFrame,
        hot_or_rejected: DataFrame,
        mark: BatchMark | None,
    ) -> None:
        steps = (
            (
                "analytics_count",
                self.analytics,
                partial(self._append_analytics, routed, mark),
            ),
            ("hot_count", self.hot, partial(self._upsert_hot, hot_or_rejected, mark)),
            (
                "quarantined",
                self.quarantine,
                partial(self._set_aside, hot_or_rejected, mark),
            ),
        )
        pending = [
            step
            for key, table, step in steps
            if counts[key] and not table.includes(mark)
        ]
        run_concurrently(routed.sparkSession, pending)

    def _append_analytics(self, batch: DataFrame, mark: BatchMark | None) -> None:
        accepted = batch.filter("analytics")
        if self._settings.enrichment.enabled:
            accepted = self._enrich(conform_to_schema(accepted, STORED_ARTICLE))
        self.analytics.append(accepted, mark)

    def _upsert_hot(self, batch: DataFrame, mark: BatchMark | None) -> None:
        recent = batch.filter(col("hot") & col("id").isNotNull())
        if isinstance(self.hot, KeyedTable) and self._purge_is_due():
            purge_cutoff = self._settings.now() - timedelta(
                days=self._settings.retention.hot_table_days
            )
            self.hot.upsert(recent, mark, deleting=~published_since(purge_cutoff))
        else:
            self.hot.upsert(recent, mark)

    def _set_aside(self, batch: DataFrame, mark: BatchMark | None) -> None:
        errors = col("errors")
        rejected = to_quarantine_rows(batch.filter(errors.isNotNull()), errors)
        # Each task has only a few rejected rows, so rebalance to avoid one small file per task.
        self.quarantine.append(rejected.hint("rebalance"), mark)

    def _route(
        self,
        messages: DataFrame,
        clock: datetime,
        cutoff: datetime,
        mark: BatchMark | None,
    ) -> DataFrame:
        """Return typed articles with a flag per store and ``errors`` set on rows to quarantine."""
        stores = self._settings.stores
        validated = parse_messages(messages).withColumn(
            "errors", _validation_errors(self._settings.admit)
        )
        is_accepted = size("errors") == 0
        is_hot = (
            is_accepted & ("hot" in stores) & published_since(cutoff).eqNullSafe(True)
        )
        is_missing_key = is_hot & col("id").isNull()
        errors = when(~is_accepted, col("errors")).when(
            is_missing_key, array(lit("missing:id"))
        )
        return cast_article_fields(validated, clock).withColumns(
            {
                "batch_id": lit(mark and mark.batch_id).cast("long"),
                "analytics": is_accepted & ("analytics" in stores),
                "hot": is_hot,
                "errors": errors,
                "raw_value": when(errors.isNotNull(), col("raw_value")),
            }
        )

    def _log(
        self,
        counts: dict[str, int],
        clock: datetime,
        mark: BatchMark | None,
        elapsed_ms: float,
    ) -> None:
        metrics = counts | {
            "batch_id": mark and mark.batch_id,
            "last_processed": datetime.now(UTC),
            "processing_time_ms": elapsed_ms,
        }
        logger.info(
            "batch %(batch_id)s: %(total_articles)d messages, %(hot_count)d hot,"
            " %(quarantined)d quarantined, %(processing_time_ms).0f ms",
            metrics,
        )
        columns = {name: lit(value) for name, value in metrics.items()}
        row = self._spark.range(0, 1, 1, 1).withColumns(
            columns | {"clock": timestamp_literal(clock)}
        )
        self.batch_log.append(row, mark)


def _count_routed_rows(routed: DataFrame) -> dict[str, int]:
    """Count rows with an ``Observation``, so the stage that caches a batch also counts it.

    An aggregation would wait for the cache, then scan it and shuffle the counts.
    """
    observation = Observation()
    observed = routed.select("hot", "analytics", "errors").observe(
        observation,
        count("*").alias("total_articles"),
        count_if("hot").alias("hot_count"),
        count_if("analytics").alias("analytics_count"),
        count("errors").alias("quarantined"),
    )
    observed.write.format("noop").save(mode="append")
    return observation.get


def _validation_errors(admission_policy: str) -> Column:
    if admission_policy == "all":
        return array().cast(STRING_ARRAY)
    return syntax_errors() if admission_policy == "well_formed" else model_errors()


def load_dump(messages: DataFrame, settings: Settings) -> ArticleWriter:
    """Load a topic dump as one batch and return the writer, which exposes the tables."""
    clock = settings.now()
    writer = ArticleWriter(messages.sparkSession, settings)
    writer.load(messages, clock, settings.retention.hot_cutoff(clock))
    return writer


def import_history(history: DataFrame, table: Table, appends: int = 1) -> None:
    """Import an existing analytics table in ``appends`` consecutive ranges of ``batch_id``.

    Each range is committed separately and existing rows are skipped, so an import can be resumed.
    """
    table.create_if_absent()
    batch_id = col("batch_id")
    history = table.missing(history, ["ingest_seq"])
    chunks = [history]
    if appends > 1:
        first, last = (
            bound or 0
            for bound in history.agg(F.min(batch_id), F.max(batch_id)).first()
        )
        bounds = [
            first + (last - first + 1) * index // appends
            for index in range(appends + 1)
        ]
        chunks = [
            history.filter(batch_id.between(low, high - 1))
            for low, high in pairwise(bounds)
        ]
    run_concurrently(table.spark, [partial(table.append, chunk) for chunk in chunks])


def quarantine_malformed(messages: DataFrame, quarantine: Table) -> None:
    """Append unparseable messages to the quarantine table, skipping those already in it."""
    quarantine.append(
        quarantine.missing(find_malformed_messages(messages), POSITION_COLUMNS).hint(
            "rebalance"
        )
    )
