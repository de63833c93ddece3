"""Settings for the ingest service and maintenance jobs, loaded from TOML."""

import tomllib
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

from newsloom.functions.times import as_utc


def _require_choice(name: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


@dataclass(frozen=True)
class Retention:
    """Retention periods per tier and table, in 24-hour days since publication."""

    hot_days: int = 7
    warm_days: int = 30
    cold_days: int = 365
    hot_table_days: int = 30
    analytics_days: int = 365

    def __post_init__(self) -> None:
        if not 0 <= self.hot_days <= self.warm_days <= self.cold_days:
            raise ValueError("retention needs 0 <= hot_days <= warm_days <= cold_days")

    def hot_cutoff(self, clock: datetime) -> datetime:
        return as_utc(clock) - timedelta(days=self.hot_days)

    def tier_limits(self, clock: datetime) -> dict[str, datetime]:
        """Return the earliest publication time for the hot, warm and cold tiers, in that order."""
        tier_days = {
            "hot": self.hot_days,
            "warm": self.warm_days,
            "cold": self.cold_days,
        }
        return {
            tier: as_utc(clock) - timedelta(days=days)
            for tier, days in tier_days.items()
        }


@dataclass(frozen=True)
class Enrichment:
    """Enrichments to compute. ``enabled`` controls whether they run during ingestion.

    ``dictionaries`` is the folder containing the word lists. If ``models`` points to a folder with
    the saved ``sentiment``, ``topics`` and ``names`` models, they replace the word lists and rules.
    """

    enabled: bool = False
    entities: bool = True
    sentiment: bool = True
    topics: bool = True
    keywords: bool = True
    dictionaries: str | None = None
    models: str | None = None

    def __post_init__(self) -> None:
        needs_lexicon = self.keywords or (
            self.models is None and (self.sentiment or self.topics)
        )
        if self.enabled and needs_lexicon and self.dictionaries is None:
            raise ValueError(
                "sentiment, topics and keywords need enrichment.dictionaries"
            )


@dataclass(frozen=True)
class Source:
    """Message source settings. ``location`` is a Kafka broker list or a Parquet file or folder.

    ``start_position`` applies only to a consumer's first run. ``options`` are passed to the Spark
    reader.
    """

    location: str = "localhost:9092"
    format: str = "kafka"
    topic: str = "raw_news"
    group_id: str | None = None
    start_position: str = "latest"
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_choice("source.format", self.format, "kafka", "parquet")
        _require_choice(
            "source.start_position", self.start_position, "earliest", "latest"
        )


@dataclass(frozen=True)
class Storage:
    """Table locations and file write settings.

    Ingestion compacts files every ``compact_every`` batches to a target size of ``file_megabytes``.
    ``buckets`` sets the bucket count of the hot and cell tables on their first write.
    """

    warehouse: str
    namespace: str = "news"
    analytics_table: str = "articles"
    hot_table: str = "hot_articles"
    cell_table: str = "cells"
    cell_versions: int = 3
    partition_by: tuple[str, ...] = ("day", "category")
    compression: str = "zstd"
    archive_format: str = "avro"
    file_megabytes: int = 128
    compact_every: int = 10
    buckets: int | None = None

    def __post_init__(self) -> None:
        if min(self.cell_versions, self.file_megabytes, self.compact_every) < 1:
            raise ValueError(
                "cell_versions, file_megabytes and compact_every must be positive"
            )
        if "day" not in self.partition_by:
            raise ValueError(
                "storage.partition_by must include day, which retention works by"
            )

    @property
    def file_bytes(self) -> int:
        return self.file_megabytes * 2**20


@dataclass(frozen=True)
class Connectors:
    """External stores that replace the two built-in warehouse tables.

    ``catalog_table`` and ``hot_table`` name the analytics and hot tables in a Spark catalog; by
    default they use the same provider. As an alternative to ``hot_table``, ``keyed_options`` (such
    as keyspace and table) can configure a store that upserts by primary key.
    """

    catalog_table: str | None = None
    catalog_provider: str = "iceberg"
    keyed_format: str = "org.apache.spark.sql.cassandra"
    keyed_options: dict[str, str] = field(default_factory=dict)
    hot_table: str | None = None
    hot_provider: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level service configuration.

    ``admit`` selects which messages are stored: ``all``, ``well_formed`` or ``valid``. The rest
    are quarantined. ``stores`` lists the target tables. If ``clock`` is unset, each batch uses its
    start time.
    """

    storage: Storage
    source: Source = Source()
    retention: Retention = Retention()
    enrichment: Enrichment = Enrichment()
    connectors: Connectors = Connectors()
    name: str = "news_articles"
    admit: str = "all"
    stores: tuple[str, ...] = ("hot", "analytics")
    trigger_interval: str = "10 seconds"
    maintenance_hours: int = 24
    clock: datetime | None = None
    spark: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_choice("admit", self.admit, "all", "well_formed", "valid")
        if self.maintenance_hours < 1:
            raise ValueError("maintenance_hours must be positive")
        for store in self.stores:
            _require_choice("stores", store, "hot", "analytics")

    def now(self) -> datetime:
        return as_utc(self.clock or datetime.now(UTC))


def load_settings(path: str | Path) -> Settings:
    """Read a TOML file whose keys and sections are the fields of :class:`Settings`."""
    return _section(Settings, tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _section[T](cls: type[T], values: dict) -> T:
    types = {setting.name: setting.type for setting in fields(cls)}
    settings = {}
    for name, value in values.items():
        if name not in types:
            raise ValueError(
                f"unknown setting {name!r}; {cls.__name__} has {', '.join(types)}"
            )
        if is_dataclass(types[name]):
            value = _section(types[name], value)
        settings[name] = tuple(value) if isinstance(value, list) else value
    return cls(**settings)
