"""Factories that open the analytics and hot tables on their configured backends."""

from pyspark.sql import SparkSession

from newsloom.settings import Settings
from newsloom.sources.connectors import (
    CatalogAnalytics,
    CatalogHotTable,
    KeyedConnector,
)
from newsloom.sources.keyed import KeyedTable
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Warehouse

type AnalyticsStore = Table | CatalogAnalytics
type HotStore = KeyedTable | CatalogHotTable | KeyedConnector


def open_analytics(spark: SparkSession, settings: Settings) -> AnalyticsStore:
    connectors = settings.connectors
    storage = settings.storage
    if connectors.catalog_table:
        return CatalogAnalytics(
            spark, connectors.catalog_table, connectors.catalog_provider, storage
        )
    return Warehouse(spark, storage).analytics()


def open_hot(spark: SparkSession, settings: Settings) -> HotStore:
    connectors = settings.connectors
    storage = settings.storage
    if connectors.hot_table:
        provider = connectors.hot_provider or connectors.catalog_provider
        return CatalogHotTable(spark, connectors.hot_table, provider, storage)
    if connectors.keyed_options:
        return KeyedConnector(spark, connectors.keyed_format, connectors.keyed_options)
    return Warehouse(spark, storage).hot()
