"""Cluster articles into identity groups by URL and into story threads by shared entities."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from newsloom.functions import text
from newsloom.functions.identity import fingerprint
from newsloom.functions.labels import empty_as_null
from newsloom.operators.components import connected_components
from newsloom.operators.groups import find_skewed_keys, salted_join, with_group_totals
from newsloom.operators.pairs import TILE_SIZE, explode_pairs
from newsloom.scratch import materialize

STORY_WINDOW = timedelta(hours=48)


def identity_groups(article_urls: DataFrame) -> DataFrame:
    """Group ids that share a ``url``, directly or transitively.

    Returns each non-empty ``id`` with its group's minimum id, id count and URL count. Ids sharing
    a URL link to one anchor id, so a common URL such as a home page adds only one edge per id.
    """
    pairs = (
        article_urls.filter(col("id") != "")
        .select("id", empty_as_null(col("url")).alias("url"))
        .distinct()
    )
    edges = materialize(
        with_group_totals(pairs, "url", ["id"], anchor=(F.min, "id")).select(
            "id", "anchor"
        )
    )
    # Count each URL only for its anchor id to avoid double counting.
    url_counts = edges.groupBy("id").agg(
        count_if(col("anchor") == col("id")).alias("urls")
    )
    return with_group_totals(
        _with_component(url_counts, edges.toDF("a", "b")),
        "component",
        ["id"],
        group_id=(F.min, "id"),
        group_size=(F.sum, lit(1)),
        group_urls=(F.sum, "urls"),
    ).select("id", "group_id", "group_size", "group_urls")


def story_threads(
    articles: DataFrame, window: timedelta = STORY_WINDOW, tile: int = TILE_SIZE
) -> DataFrame:
    """Cluster articles that share two entities and were published within ``window`` of each other.

    Links are transitive. Returns each ``id`` with its thread's minimum id, size and earliest
    publication time.
    """
    window_micros = window // timedelta(microseconds=1)
    article_entities = materialize(
        articles.select(
            "id",
            "published",
            text.named_entities(text.article_text()).alias("entities"),
            unix_micros("published").alias("time"),
        )
    )
    candidates = article_entities.filter(
        col("time").isNotNull() & (size("entities") >= 2)
    ).withColumn(
        "period", expr(f"(time - pmod(time, {window_micros})) div {window_micros}")
    )
    duplicate_edges, representatives = _collapse_identical_entity_sets(candidates)
    edges = _links_by_entity_pair(
        _with_shared_entities(representatives), window_micros, tile
    )
    return with_group_totals(
        _with_component(
            article_entities.select("id", "published"),
            edges.unionByName(duplicate_edges),
        ),
        "component",
        ["id"],
        thread_id=(F.min, "id"),
        thread_size=(F.sum, lit(1)),
        thread_start=(F.min, "published"),
    ).select("id", "thread_id", "thread_size", "thread_start")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges).withColumnRenamed("node", "id")
    return nodes.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _collapse_identical_entity_sets(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges and representatives for groups of articles with the same entities and period.

    Any article linked to a group member is also linked to the earliest or latest member, so only
    those two need to be matched, regardless of the number of duplicates.
    """
    sort_key = struct("time", "id")
    group_key = struct(fingerprint(array_join("entities", ",")), "period")
    bounds = {"first": (F.min, sort_key), "last": (F.max, sort_key)}
    with_bounds = with_group_totals(
        articles.withColumn("twins", group_key), "twins", ["id"], **bounds
    )
    with_bounds = materialize(with_bounds.drop("twins"))
    edges = with_bounds.select(col("id").alias("a"), col("first.id").alias("b"))
    is_representative = col("id").isin(col("first.id"), col("last.id"))
    return edges, with_bounds.filter(is_representative).select(*articles.columns)


def _with_shared_entities(articles: DataFrame) -> DataFrame:
    """Keep only the entities that another article mentions in the same or an adjacent period."""
    period = col("period")
    mentions = articles.select(
        "id", "time", "period", explode("entities").alias("entity")
    )
    shared = materialize(
        mentions.withColumn("period", explode(sequence(period - 1, period + 1)))
        .groupBy(struct("entity", "period").alias("slot"))
        .count()
        .filter(col("count") > 1)
    )
    keyed_mentions = mentions.withColumn("slot", struct("entity", "period"))
    return (
        salted_join(
            keyed_mentions, shared, "slot", ["id"], find_skewed_keys(shared), "inner"
        )
        .groupBy("id", "time", "period")
        .agg(sort_array(collect_list("entity")).alias("entities"))
    )


def _links_by_entity_pair(
    articles: DataFrame, window_micros: int, tile: int
) -> DataFrame:
    """Build enough edges to connect all linked articles without a pairwise self-join.

    Time is bucketed into periods one window long. Articles sharing an entity pair and period are
    all linked, so each gets an edge to the earliest. An article linked to any article in the next
    period is also linked to the earliest one there, so it gets an edge to that one as well.
    """
    bucketed = (
        materialize(explode_pairs(articles, "entities", tile))
        .withColumn("ahead", explode(array(lit(0), lit(1))))
        .select(
            "id",
            "time",
            "ahead",
            struct("first", "second", col("period") + col("ahead")).alias("drawer"),
        )
    )
    in_period_sort_key = when(col("ahead") == 0, struct("time", "id"))
    return (
        with_group_totals(
            bucketed, "drawer", ["id"], earliest=(F.min, in_period_sort_key)
        )
        .filter(col("earliest.time") - col("time") <= window_micros)
        .select(col("id").alias("a"), col("earliest.id").alias("b"))
    )
