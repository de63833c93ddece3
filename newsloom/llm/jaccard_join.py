"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size forms
a single shingle. A null or blank text has an empty set and matches nothing, not even its own
duplicates. The join is exact, barring collisions between 64-bit shingle hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from newsloom.llm.documents import (
    document_key,
    is_blank,
    text_or_empty,
    join_document_results,
    apply_preserving_schema,
)
from newsloom.llm.heavy_light import PACK_SETS, join_sets
from newsloom.llm.shingles import build_ranked_sets, text_key
from newsloom.operators.components import connected_components
from newsloom.operators.groups import find_skewed_keys, salted_join, with_group_totals
from newsloom.scratch import materialize

# An anchor shared by more than this many sets defines a large cluster.
CROWD_SETS = 4 * PACK_SETS


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity (in percent) for two documents to match."""

    shingle_words: int = 5
    min_percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent lies above 50 and up to 100"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size``.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``, and
    its size is its row count. Identical texts share one set. Members of a large cluster are first
    compared only with its most representative text, so cost is linear in the cluster size rather
    than quadratic.

    Duplicate rows get the same result, and ids need not be unique. A component's id is null only
    if all its ids are null. Empty input returns no rows. Result columns overwrite existing columns
    of the same name.
    """
    texts = _assign_components(docs, similarity)

    def result_columns(result: Column) -> dict[str, Column]:
        is_empty = result["size"] == 0
        return {
            "n_shingles": result["size"],
            "component_id": when(is_empty, col("doc_id")).otherwise(
                result["first"]["doc_id"]
            ),
            "component_size": when(is_empty, 1).otherwise(result["members"]),
        }

    skewed_keys = find_skewed_keys(texts.select("set", "rows"))
    return join_document_results(docs, text_key(), texts, result_columns, skewed_keys)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicates`` component.

    Blank documents are retained. Rows with the same id and text are deduplicated. The output has
    the same columns as ``docs``.
    """
    texts = _assign_components(docs, similarity)
    representatives = texts.filter(col("first.set") == col("set")).select(
        "first.doc", "rows"
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        with_counts = join_document_results(
            df,
            document_key(),
            representatives,
            lambda result: {"copies": result["rows"]},
        )
        possible_duplicates = with_counts.filter(
            coalesce(col("copies") > 1, is_blank())
        )
        return with_counts.filter(col("copies") == 1).union(
            possible_duplicates.dropDuplicates(["doc_id", "text"])
        )

    return apply_preserving_schema(docs, deduplicate)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> DataFrame:
    """Return all similar pairs of distinct texts as their smallest ids, with ``a`` <= ``b``.

    Output is quadratic in the cluster size, so prefer ``find_near_duplicates`` when clusters may
    be large. ``boundary`` overrides the maximum prefix length of a light set.
    """
    texts, sets = _texts_and_sets(docs, similarity)
    candidate_sets = _filter_candidate_sets(sets).withColumn(
        "component", lit(None).cast("binary")
    )
    edges = materialize(
        join_sets(candidate_sets, similarity.min_percent, False, boundary)
    )
    with_ids = edges
    for side in "ab":
        ids = texts.select(
            col("set").alias(side), col("first.doc_id").alias(f"id_{side}")
        )
        with_ids = salted_join(
            with_ids,
            ids,
            side,
            ["a", "b"],
            find_skewed_keys(edges.groupBy(side).count()),
        )
    sorted_ids = sort_array(array("id_a", "id_b"))
    return with_ids.select(sorted_ids[0].alias("a"), sorted_ids[1].alias("b"))


def _texts_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts (with ``rows`` count and ``first`` row) and their ranked sets."""
    keyed = docs.select(
        text_key(),
        document_key(),
        "doc_id",
        octet_length(text_or_empty()).alias("bytes"),
    )
    sort_key = struct(
        col("doc_id").isNull().alias("is_nameless"), "doc_id", "doc", "set"
    )
    texts = materialize(
        keyed.groupBy("set").agg(
            count("*").alias("rows"),
            F.min(sort_key).alias("first"),
            F.max("bytes").alias("bytes"),
        )
    )
    text_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    sets = build_ranked_sets(
        docs, text_bytes, similarity.shingle_words, similarity.min_percent
    )
    return texts.drop("bytes"), materialize(sets)


def _filter_candidate_sets(sets: DataFrame) -> DataFrame:
    return sets.filter(col("prefix").isNotNull())


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each distinct text to a connected component.

    Returns each text's ``set``, ``rows`` and ``size``, along with its component's ``first`` row
    and total row count (``members``).
    """
    texts, sets = _texts_and_sets(docs, similarity)
    large_clusters = materialize(
        connected_components(
            _link_to_cluster_centres(
                _filter_candidate_sets(sets), similarity.min_percent
            )
        )
    ).toDF("set", "component")
    candidate_sets = _filter_candidate_sets(sets).join(large_clusters, "set", "left")
    edges = join_sets(candidate_sets, similarity.min_percent, spanning=True)
    components = connected_components(edges.union(large_clusters)).toDF(
        "set", "component"
    )

    labelled = texts.join(sets.select("set", "size"), "set").join(
        components, "set", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "set"))
    totals = with_group_totals(
        materialize(labelled.withColumnRenamed("first", "own_first")),
        "component",
        ["set"],
        first=(F.min, "own_first"),
        members=(F.sum, "rows"),
    )
    return materialize(totals.select("set", "rows", "size", "first", "members"))


def _link_to_cluster_centres(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return verified edges from each large cluster's centre (lowest ``rarity``) to its members."""
    set_anchors = sets.select("set", "rarity", explode("anchors").alias("anchor"))
    anchor_stats = set_anchors.groupBy("anchor").agg(
        count("*").alias("sets"), F.min(struct("rarity", "set"))["set"].alias("centre")
    )
    large_clusters = materialize(anchor_stats.filter(col("sets") > CROWD_SETS))
    if large_clusters.isEmpty():
        return large_clusters.select(col("centre").alias("a"), col("centre").alias("b"))

    skewed_keys = find_skewed_keys(large_clusters.select("anchor", "sets"))
    candidates = salted_join(
        set_anchors, large_clusters, "anchor", ["set"], skewed_keys, "inner"
    )
    centres_by_set = materialize(
        candidates.groupBy("set").agg(collect_set("centre").alias("centres"))
    )
    centres = sets.select(
        col("set").alias("centre"), struct("size", "shared").alias("other")
    )
    pairs = salted_join(
        sets.join(centres_by_set, "set").withColumn("centre", explode("centres")),
        materialize(centres.join(large_clusters, "centre", "left_semi")),
        "centre",
        ["set"],
        find_skewed_keys(large_clusters.groupBy("centre").sum("sets")),
        "inner",
    )
    overlap = size(array_intersect("shared", "other.shared")).cast("long")
    combined_size = col("size") + col("other.size")
    return pairs.filter(
        (100 + min_percent) * overlap >= min_percent * combined_size
    ).select(col("centre").alias("a"), col("set").alias("b"))
