"""Detect benchmark contamination in the corpus using Wu-Manber multi-pattern search."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    collect_set,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from newsloom.llm.batches import as_lists, as_struct, batched_text_udf
from newsloom.llm.documents import (
    document_key,
    text_or_empty,
    with_derived_columns,
    join_document_results,
)
from newsloom.llm.wu_manber import Patterns, WordStream, build_window_patterns
from newsloom.scratch import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the n-gram overlap between each document and ``benchmark`` (``item_id``, ``text``).

    Words are compared with punctuation removed and ASCII letters lower-cased. A word is a hit if
    it is part of a match of ``window`` consecutive words of an item, or of an entire shorter item.
    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based, inclusive word ranges), the sorted
    matching ``item_ids``, and ``contaminated``, which is true if there is at least one hit and
    hits make up at least ``min_percent`` of the words.

    The search runs map-side, without a shuffle. A benchmark larger than ``shard_bytes`` is
    hash-partitioned into shards of about that size, each searched in a separate pass to bound
    driver and executor memory; only the hits are merged.

    Texts and items that are null or have no words match nothing. Duplicate items and item ids are
    allowed; an item with a null id produces hits but is omitted from ``item_ids``. Each row is
    evaluated on its own text, regardless of its id. An empty benchmark flags no documents, and an
    empty input returns no rows. Result columns overwrite columns of the same name.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_shards = math.ceil(total_bytes / shard_bytes)
    build_columns = partial(_contamination_columns, min_percent=min_percent)
    if num_shards <= 1:
        return with_derived_columns(
            docs, _match_benchmark(items, window), build_columns
        )

    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    searches = (
        _match_benchmark(items.filter(shard_id == i), window) for i in range(num_shards)
    )
    shard_results = [
        materialize(docs.select(document_key(), found.alias("found")))
        for found in searches
    ]
    merged = (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc")
        .agg(
            F.max("found.n_words").alias("n_words"),
            _sorted_distinct(flatten(collect_set("found.hit_words"))).alias(
                "hit_words"
            ),
            flatten(collect_set("found.item_ids")).alias("item_ids"),
        )
    )
    return join_document_results(docs, document_key(), merged, build_columns)


def _match_benchmark(items: DataFrame, window: int) -> Column:
    shard = items.toArrow()
    patterns = build_window_patterns(shard["text"].combine_chunks(), window)
    id_type = items.schema["item_id"].dataType.simpleString()
    search_udf = batched_text_udf(
        partial(_find_hits, patterns, shard["item_id"].combine_chunks()),
        f"struct<n_words: bigint, hit_words: array<int>, item_ids: array<{id_type}>>",
    )
    return search_udf(text_or_empty())


def _find_hits(
    all_patterns: list[Patterns], item_ids: pa.Array, texts: pa.Array
) -> pa.Array:
    stream = WordStream(texts)
    is_hit = np.zeros(len(stream.words), bool)
    text_item_pairs = np.zeros(0, np.int64)
    for patterns in all_patterns:
        for positions, items in patterns.occurrences(stream):
            is_hit[np.unique(positions)[:, None] + np.arange(patterns.length)] = True
            text_item_pairs = np.union1d(
                text_item_pairs, stream.owners[positions] << 32 | items
            )
    hits = np.flatnonzero(is_hit)
    text_indices = stream.owners[hits]
    matched_texts, matched_items = np.divmod(text_item_pairs, 1 << 32)
    return as_struct(
        n_words=stream.counts,
        hit_words=as_lists(
            hits - stream.firsts[text_indices], text_indices, len(texts)
        ),
        item_ids=as_lists(item_ids.take(matched_items), matched_texts, len(texts)),
    )


def _contamination_columns(found: Column, min_percent: int) -> dict[str, Column]:
    hits = found["hit_words"]
    n_words = found["n_words"]
    n_hit = size(hits).cast("long")
    span_starts = F.filter(
        hits, lambda position, i: ~get(hits, i - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        hits, lambda position, i: ~get(hits, i + 1).eqNullSafe(position + 1)
    )
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_spans": arrays_zip(
            span_starts.alias("first_word"), span_ends.alias("last_word")
        ),
        "item_ids": _sorted_distinct(array_compact(found["item_ids"])),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    }


def _sorted_distinct(values: Column) -> Column:
    return sort_array(array_distinct(values))
