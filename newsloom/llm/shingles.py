"""Build the shingle set of each distinct text, sorted by ascending document frequency.

Exploding to one row per shingle would produce many times the size of the corpus, so the texts are
hash-partitioned into blocks instead. Each block sends its distinct shingles to counting buckets as
packed arrays of 32-bit keys and receives one byte per shingle: its log-scaled document frequency.
Key collisions only overestimate a frequency, consistently across blocks, so no matches are lost.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from newsloom.llm.batches import as_bytes, split_words
from newsloom.llm.documents import text_or_empty

BLOCK_BYTES = 3 << 20

# A shingle found in n texts has frequency level ceil(3 * log2(n)), so level 0 means unique.
_LEVELS_PER_DOUBLING = 3

# Odd multipliers: one for the rolling shingle hash and three for the MinHash permutations.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MINHASH_MULTIPLIERS = np.array(
    [[0xBF58476D1CE4E5B9], [0x94D049BB133111EB], [0xD6E8FEB86659FD93]], np.uint64
)

_SETS_SCHEMA = """set binary, size bigint, shared array<bigint>, prefix int, scan_cost double,
           rarity double, anchors array<bigint>"""


def text_key() -> Column:
    """Return the ``set`` column: a 128-bit hash that identifies a text and its shingle set."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("set")


def build_ranked_sets(
    docs: DataFrame, text_bytes: int, width: int, min_percent: int
) -> DataFrame:
    """Return the ``set`` key and shingle count (``size``) of each distinct text.

    ``text_bytes`` is the total size of the distinct texts. The remaining columns are null for sets
    with too many unique shingles to reach ``min_percent`` similarity with any other set:

    - ``shared``: the 64-bit hashes of the non-unique shingles, rarest first.
    - ``prefix``: the prefix filter length; prefixes of similar sets have two shingles in common.
    - ``scan_cost``: the estimated total length of the posting lists for that prefix.
    - ``rarity``: the mean inverse frequency of the shingles, lowest at the centre of a cluster.
    - ``anchors``: three MinHash values, which similar sets tend to share.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(text_bytes / BLOCK_BYTES), parallelism)
    block_id = pmod(xxhash64(text_or_empty()), lit(num_blocks)).alias("block")
    # Duplicate texts hash to the same block and are deduplicated map-side before the shuffle.
    blocks = docs.groupBy(block_id).agg(collect_set(text_or_empty()).alias("texts"))

    requests = blocks.mapInArrow(
        partial(_build_frequency_requests, width=width, buckets=num_blocks),
        "bucket bigint, block bigint, keys array<int>, texts array<smallint>",
    )
    responses = (
        requests.groupBy("bucket")
        .applyInArrow(
            _resolve_frequency_requests, "bucket bigint, block bigint, levels binary"
        )
        .groupBy("block")
        .agg(
            sort_array(collect_list(struct("bucket", "levels")))["levels"].alias(
                "levels"
            )
        )
    )
    schema = to_arrow_schema(DataType.fromDDL(_SETS_SCHEMA))
    rank_blocks = partial(
        _rank_blocks, width=width, min_percent=min_percent, schema=schema
    )
    return blocks.join(responses.hint("merge"), "block", "left").mapInArrow(
        rank_blocks, _SETS_SCHEMA
    )


def _postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by both."""
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    hashes = np.r_[hashes[encoded.indices.to_numpy()], np.zeros(width, np.uint64)]

    words_left = np.cumsum(words.counts)[words.owners] - np.arange(len(words.owners))
    shingles = np.zeros(len(words_left), np.uint64)
    for offset in range(width):
        shingles = shingles * _ROLLING_HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ] * (words_left > offset)
    is_shingle = words_left >= np.minimum(words.counts, width)[words.owners]
    shingles = shingles[is_shingle]
    text_ids = words.owners[is_shingle]

    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = text_ids[order]
    duplicates = np.flatnonzero((np.diff(shingles) == 0) & (np.diff(text_ids) == 0))
    return np.delete(shingles, duplicates), np.delete(text_ids, duplicates)


def _build_frequency_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's shingle keys and local document counts, grouped by bucket.

    The high 32 bits of a shingle hash select the bucket, and the low 32 bits are its key.
    """
    for batch in batches:
        for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
            shingles, doc_counts = np.unique(
                _postings(texts.values, width)[0], return_counts=True
            )
            bucket_ids, sizes = np.unique(
                (shingles >> 32) * buckets >> 32, return_counts=True
            )
            offsets = np.r_[0, np.cumsum(sizes)]
            doc_counts = doc_counts.clip(max=np.iinfo(np.int16).max).astype(np.int16)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids.astype(np.int64),
                    "block": np.full(len(bucket_ids), block_id),
                    "keys": pa.ListArray.from_arrays(
                        offsets, shingles.astype(np.int32)
                    ),
                    "texts": pa.ListArray.from_arrays(offsets, doc_counts),
                }
            )


def _resolve_frequency_requests(bucket: pa.Table) -> pa.Table:
    _, key_indices = np.unique(
        pc.list_flatten(bucket["keys"]).to_numpy(), return_inverse=True
    )
    doc_counts = np.bincount(key_indices, pc.list_flatten(bucket["texts"]).to_numpy())
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(doc_counts)).astype(np.uint8)[
        key_indices
    ]
    ends = np.cumsum(pc.list_value_length(bucket["keys"]).to_numpy())
    packed = pa.array(
        [chunk.tobytes() for chunk in np.split(levels, ends[:-1])], pa.binary()
    )
    return bucket.select(["bucket", "block"]).append_column("levels", packed)


def _rank_blocks(
    batches: Iterator[pa.RecordBatch], width: int, min_percent: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, packed_levels in zip(batch["texts"], batch["levels"]):
            shingles, text_ids = _postings(texts.values, width)
            levels = np.frombuffer(b"".join(packed_levels.as_py() or []), np.uint8)
            levels = np.repeat(levels, np.unique(shingles, return_counts=True)[1])
            sizes = np.bincount(text_ids, minlength=len(texts)).tolist()

            shared = np.flatnonzero(levels)
            shared = shared[
                np.argsort(text_ids[shared] << 8 | levels[shared], kind="stable")
            ]
            offsets = np.searchsorted(
                text_ids[shared], np.arange(len(texts) + 1)
            ).tolist()
            rows = []
            for text, size, start, end in zip(
                as_bytes(texts.values), sizes, offsets, offsets[1:]
            ):
                rows.append({"set": hashlib.sha256(text).digest()[:16], "size": size})
                if size and 100 * (end - start) >= min_percent * size:
                    indices = shared[start:end]
                    rows[-1] |= _described(
                        size, shingles[indices], levels[indices], min_percent
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _described(
    size: int, shared: np.ndarray, levels: np.ndarray, min_percent: int
) -> dict:
    min_overlap = -(-min_percent * size // 100)
    prefix_length = min(len(shared) - min_overlap + 2, len(shared))
    frequencies = np.exp2(levels / _LEVELS_PER_DOUBLING)
    return {
        "shared": shared.view(np.int64),
        "prefix": prefix_length,
        "scan_cost": frequencies[:prefix_length].sum(),
        "rarity": (size - len(shared) + (1 / frequencies).sum()) / size,
        "anchors": (shared * _MINHASH_MULTIPLIERS).min(axis=1).view(np.int64),
    }
