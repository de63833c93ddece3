"""Size-aware set similarity join (Deng, Tao and Li, 2018) over ``build_ranked_sets`` output.

Similar sets share at least two prefix shingles. Light sets (those with a short prefix) enumerate
their prefix's two-element subsets and join on them. Heavy sets would have too many subsets, so
they scan the posting lists for their prefix and count matches instead. The size boundary between
light and heavy is chosen to minimise the total estimated cost.

Sets that are likely to be similar are batched into packs of bounded size. Posting lists reference
packs rather than sets, and each candidate pair of packs is verified with one matrix product. This
avoids generating a row for every pair in a group of near duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.operators.groups import find_skewed_keys, salted_lookup, salted_join
from newsloom.scratch import materialize

# Approximate pack capacity in sets or shingles, whichever is reached first.
PACK_SETS, PACK_SHINGLES = 64, 1 << 15

# Longer prefixes are always heavy, which caps the number of subsets per set.
_LARGEST_BOUNDARY = 256

# Cost of a subset relative to a posting list entry. A subset becomes a row that is shuffled and
# stored, while an entry is only compared, once per pack.
SUBSET_COST = 64


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the maximum light prefix length that minimises the combined subset and scan cost."""
    prefix_length = least("prefix", lit(_LARGEST_BOUNDARY + 1))
    histogram = (
        sets.groupBy(prefix_length).agg(F.count("*"), F.sum("scan_cost")).collect()
    )

    def estimate_cost(boundary: int) -> float:
        return sum(
            (
                SUBSET_COST * count * prefix * (prefix - 1) / 2
                if prefix <= boundary
                else scan_cost
            )
            for prefix, count, scan_cost in histogram
        )

    return min(range(2, _LARGEST_BOUNDARY + 1), key=estimate_cost)


def join_sets(
    sets: DataFrame, min_percent: int, spanning: bool, boundary: int | None = None
) -> DataFrame:
    """Return the set pairs (``a``, ``b``) with a Jaccard similarity of at least ``min_percent``.

    Pairs with the same non-null ``component`` are already connected and are skipped.
    With ``spanning``, each pair of packs emits only a spanning forest of its edges.
    ``boundary`` affects performance but not the result.
    """
    packs = materialize(_pack_sets(sets))
    postings = materialize(
        _build_inverted_index(
            packs, max(boundary or choose_size_boundary(sets), 2), min_percent
        )
    )
    candidates = materialize(_across_packs(postings).union(_within_packs(postings)))

    # Join the smaller pack first, since the first side is shuffled again for each of its pairs.
    smaller = packs.select(col("pack").alias("smaller"), col("members").alias("left"))
    larger = packs.select(col("pack").alias("larger"), col("members").alias("right"))
    with_smaller = salted_lookup(candidates, smaller, "smaller", ["larger"])
    skewed_keys = find_skewed_keys(candidates.groupBy("larger").count())
    pairs = salted_join(
        with_smaller, larger, "larger", ["smaller"], skewed_keys, "inner"
    )
    verify = partial(
        _verify_candidate_pairs, min_percent=min_percent, spanning=spanning
    )
    return pairs.select("left", "right").mapInArrow(verify, "a binary, b binary")


def _pack_sets(sets: DataFrame) -> DataFrame:
    """Return each ``pack`` with its ``members`` and a ``group`` shared only within its component.

    Sets are bucketed into cells by component and first anchor, or by their first two anchors if
    they have no component. Oversized cells are split into multiple packs.
    """
    is_connected = col("component").isNotNull()
    anchors = F.slice("anchors", 1, when(is_connected, 1).otherwise(2))
    cells = sets.withColumn("cell", xxhash64("component", anchors))
    load = F.sum(greatest("size", lit(PACK_SHINGLES // PACK_SETS))).alias("cell_load")
    oversized = materialize(
        cells.groupBy("cell").agg(load).filter(col("cell_load") > PACK_SHINGLES)
    )
    salt = pmod(F.hash("set"), ceil(col("cell_load") / PACK_SHINGLES))
    return (
        salted_join(cells, oversized, "cell", ["set"], find_skewed_keys(oversized))
        .groupBy(xxhash64("cell", salt).alias("pack"))
        .agg(
            F.min(when(is_connected, xxhash64("component"))).alias("group"),
            coalesce(F.max("cell_load"), lit(0)).alias("cell_load"),
            F.sum("size").alias("weight"),
            collect_list(struct("set", "size", "prefix", "shared")).alias("members"),
        )
        .withColumn("group", coalesce("group", "pack"))
    )


def _build_inverted_index(
    packs: DataFrame, boundary: int, min_percent: int
) -> DataFrame:
    """Build the inverted index, with one row per ``signature`` and pack containing it.

    A candidate needs two ``votes``: a subset counts as two and a single shingle as one. Light
    sets are also indexed by single shingle, but only heavy sets ``probe`` those lists. ``room`` is
    the largest set size that could still match, given the shingles from the signature onward.
    """
    shared = col("shared")
    is_light = col("prefix") <= boundary

    def make_entry(signature: Column, position: Column, votes: int) -> Column:
        return struct(
            signature.alias("signature"),
            position.alias("place"),
            lit(votes).alias("votes"),
        )

    def subsets_ending_with(second: Column, position: Column) -> Column:
        # A singleton set only matches identical sets, so pair its shingle with itself.
        preceding = F.slice(shared, 1, when(col("size") == 1, 1).otherwise(position))
        return transform(
            preceding, lambda first: make_entry(xxhash64(first, second), position, 2)
        )

    prefix = F.slice(shared, 1, col("prefix"))
    singletons = transform(
        prefix, lambda shingle, position: make_entry(shingle, position, 1)
    )
    subsets = flatten(transform(prefix, subsets_ending_with))
    entries = when(is_light, concat(singletons, subsets)).otherwise(singletons)

    pack_cols = ["pack", "group", "cell_load", "weight"]
    max_overlap = col("n_shared") - greatest(col("place") - 1, lit(0))
    max_match_size = floor(max_overlap * float(100 + min_percent) / min_percent) - col(
        "size"
    )
    return (
        packs.select(*pack_cols, inline("members"))
        .select(
            *pack_cols,
            "size",
            "prefix",
            size(shared).alias("n_shared"),
            entries.alias("all")
        )
        .select("*", inline_outer("all"))
        .groupBy("signature", "votes", *pack_cols)
        .agg(
            F.count("*").alias("holders"),
            bool_or(~is_light | (col("votes") == 2)).alias("probe"),
            F.min("size").alias("size"),
            F.max(max_match_size).alias("room"),
        )
    )


def _within_packs(postings: DataFrame) -> DataFrame:
    """Return packs in which sets share a signature, as ``larger`` with a null ``smaller``."""
    candidates = postings.filter(
        "group = pack AND holders > 1 AND probe AND size <= room"
    )
    return candidates.select(lit(None).cast("long"), "pack").distinct()


def _across_packs(postings: DataFrame) -> DataFrame:
    """Return (``smaller``, ``larger``) pack pairs from different groups with at least two votes.

    Each posting list is joined only with the entries outside its largest group (``lead``), which
    avoids a self-join of a very large group.
    """
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"),
        max_by("group", "cell_load").alias("lead"),
        (bool_or("probe") & (F.min("group") != F.max("group"))).alias("is_contested"),
    )
    shared_signatures = materialize(signature_stats.filter("is_contested"))
    skewed_keys = find_skewed_keys(shared_signatures.select("signature", "length"))
    lead_groups = shared_signatures.select("signature", "lead")
    entries = materialize(
        salted_join(postings, lead_groups, "signature", ["pack"], skewed_keys, "inner")
    )

    non_lead = entries.filter("group != lead").select(
        "signature", struct("*").alias("other")
    )
    matches = salted_join(
        entries, non_lead, "signature", ["pack"], skewed_keys, "inner"
    ).filter(
        """group != other.group AND (group = lead OR pack < other.pack) AND (probe OR other.probe)
           AND size <= other.room AND other.size <= room"""
    )
    sides = struct("weight", "pack"), struct("other.weight", "other.pack")
    return (
        matches.groupBy(
            least(*sides)["pack"].alias("smaller"),
            greatest(*sides)["pack"].alias("larger"),
        )
        .agg(F.sum("votes").alias("votes"))
        .filter(col("votes") >= 2)
        .drop("votes")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], min_percent: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for smaller, larger in zip(batch["left"], batch["right"]):
            left = (smaller if smaller.is_valid else larger).values
            right = larger.values
            is_similar = _are_similar(left, right, min_percent)
            rows, columns = np.nonzero(
                is_similar if smaller.is_valid else np.triu(is_similar, 1)
            )
            set_ids = np.array(
                left.field("set").to_pylist() + right.field("set").to_pylist(), object
            )
            pairs = zip(set_ids[rows], set_ids[len(left) + columns])
            edges.extend(_spanning_forest(pairs) if spanning else pairs)
        endpoints = [
            pa.array([edge[side] for edge in edges], pa.binary()) for side in (0, 1)
        ]
        yield pa.record_batch(endpoints, ["a", "b"])


def _are_similar(
    left: pa.StructArray, right: pa.StructArray, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of which set pairs from two packs meet the Jaccard threshold."""
    shingle_lists = [pack.field("shared") for pack in (left, right)]
    shingles = [nested.flatten() for nested in shingle_lists]
    common = pc.unique(shingles[0].filter(pc.is_in(shingles[0], shingles[1])))
    incidence_matrices = []
    for nested, flat in zip(shingle_lists, shingles):
        columns = pc.index_in(flat, common)
        rows = pc.list_parent_indices(nested).filter(columns.is_valid())
        incidence_matrices.append(np.zeros((len(nested), len(common))))
        incidence_matrices[-1][rows.to_numpy(), columns.drop_null().to_numpy()] = 1
    overlaps = incidence_matrices[0] @ incidence_matrices[1].T
    unions = (
        left.field("size").to_numpy()[:, None]
        + right.field("size").to_numpy()
        - overlaps
    )
    return 100 * overlaps >= min_percent * unions


def _spanning_forest(
    edges: Iterator[tuple[bytes, bytes]],
) -> Iterator[tuple[bytes, bytes]]:
    """Yield only the edges whose endpoints are not already connected by earlier edges."""
    trees = {}
    for a, b in edges:
        tree_a = trees.setdefault(a, [a])
        tree_b = trees.setdefault(b, [b])
        if tree_a is not tree_b:
            tree_a += tree_b
            trees.update(dict.fromkeys(tree_b, tree_a))
            yield a, b
