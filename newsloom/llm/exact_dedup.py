"""Exact duplicate detection using polynomial fingerprints and chunk-by-chunk verification.

The fingerprint of the bytes b0, b1, ... is the sum of bi * BASE ** i modulo a prime. A chunk at
byte offset n therefore contributes its own hash times BASE ** n, so the chunks of a large document
can be hashed by different tasks and summed in any order.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    first,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from newsloom.llm.batches import as_bytes, batched_text_udf
from newsloom.llm.documents import (
    ascii_lower,
    document_key,
    prefilter_documents,
    text_or_empty,
    join_document_results,
)
from newsloom.operators.groups import find_skewed_keys, salted_lookup, salted_join
from newsloom.scratch import materialize

PRIME = 2**61 - 1
BASE = 0x1B87_3593_CC9E_2D51

# The dot product of a chunk's bytes and the 32-bit halves of the powers must fit in 64 bits.
_MAX_CHUNK_BYTES = 1 << 22


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1 << 16, prime: int = PRIME
) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z.

    Adds ``keep_id`` (the group's largest id), ``group_size`` (its row count) and ``kept`` (whether
    the row has that id). The result doesn't depend on ``prime`` or ``chunk_bytes``: each document
    is compared with the highest-keyed document sharing its fingerprint, and hash collisions are
    regrouped. Comparisons for a large group are distributed across tasks.

    Null and empty texts form one group. Null ids sort first. Rows that tie for the largest id,
    such as duplicate rows, are all marked as kept and counted in ``group_size``. Empty input
    returns no rows. Result columns overwrite existing columns of the same name.
    """
    unresolved = materialize(compute_fingerprints(docs, chunk_bytes, prime))
    confirmed = [unresolved.withColumn("leader", col("doc")).limit(0)]
    while not unresolved.isEmpty():
        candidates = materialize(_find_duplicate_candidates(unresolved))
        compared = materialize(_verify_candidates(docs, candidates, chunk_bytes))
        confirmed.append(compared.filter("equal").drop("equal"))
        unresolved = compared.filter(~col("equal")).drop("equal", "leader")

    duplicates = reduce(DataFrame.unionByName, confirmed)
    sizes = materialize(duplicates.groupBy("leader").agg(F.sum("rows").alias("size")))
    groups = salted_join(
        duplicates, sizes, "leader", ["doc"], find_skewed_keys(sizes), "inner"
    )

    def result_columns(group: Column) -> dict[str, Column]:
        keep_id = coalesce(group["leader"]["doc_id"], "doc_id")
        return {
            "keep_id": keep_id,
            "group_size": coalesce(group["size"], lit(1)),
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }

    return join_document_results(
        docs, document_key(), groups.select("doc", "leader", "size"), result_columns
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = 1 << 16, prime: int = PRIME
) -> DataFrame:
    """Return each ``doc`` with its row count (``rows``) and ``fingerprint`` (length and hash)."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")
    contents = docs.select(
        document_key(), text_or_empty().cast("binary").alias("content")
    )
    with_length = contents.withColumn("length", length("content"))
    is_large = col("length") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        with_length.filter(is_large), chunk_bytes
    ).repartition("doc", "start")
    chunks = _split_into_chunks(with_length.filter(~is_large), chunk_bytes).union(
        large_doc_chunks
    )

    hash_udf = batched_text_udf(
        partial(_shifted_hashes, _powers(chunk_bytes, prime), prime), "bigint"
    )
    terms = chunks.select(
        "doc", "length", "start", hash_udf("chunk", "start").alias("term")
    )
    totals = terms.groupBy("doc", "length").agg(
        count_if(col("start") == 0).alias("rows"),
        F.sum(col("term").cast("decimal(20)")).alias("total"),
    )
    # Duplicate rows each contribute the same terms, so divide out the row count.
    doc_hash = expr(f"(total % (CAST(rows AS decimal(18)) * {prime})) div rows").alias(
        "hash"
    )
    return totals.select("doc", "rows", struct("length", doc_hash).alias("fingerprint"))


def _split_into_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``content`` into one or more rows, each with a ``chunk`` and its ``start`` offset."""
    last_offset = greatest(length("content") - 1, lit(0))
    chunks = transform(
        sequence(lit(0), last_offset, lit(chunk_bytes)),
        lambda start: struct(
            start.alias("start"),
            substring("content", start + 1, chunk_bytes).alias("chunk"),
        ),
    )
    return df.select("*", inline(chunks)).drop("content")


def _powers(count: int, prime: int) -> np.ndarray:
    """Return the first ``count`` powers of ``BASE`` mod ``prime`` as high and low 32-bit rows."""
    powers = [1]
    while len(powers) < count:
        powers.append(powers[-1] * BASE % prime)
    return np.array(np.divmod(powers, 1 << 32), np.uint64)


def _shifted_hashes(
    powers: np.ndarray, prime: int, chunks: pa.Array, starts: pa.Array
) -> list:
    terms = []
    for chunk, start in zip(as_bytes(chunks), starts.to_pylist()):
        high, low = (
            powers[:, : len(chunk)] @ np.frombuffer(chunk.lower(), np.uint8)
        ).tolist()
        terms.append(((high << 32) + low) * pow(BASE, start, prime) % prime)
    return terms


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents whose fingerprint has multiple rows, with the max ``doc`` as ``leader``."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("doc").alias("leader"), F.sum("rows").alias("size")
    )
    candidate_groups = materialize(groups.filter(col("size") > 1))
    skewed_keys = find_skewed_keys(candidate_groups.select("fingerprint", "size"))
    return salted_join(
        fingerprints,
        candidate_groups.drop("size"),
        "fingerprint",
        ["doc"],
        skewed_keys,
        "inner",
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add ``equal`` to ``candidates``, true when all of a document's chunks match its leader's."""
    candidate_docs = prefilter_documents(docs, candidates)
    texts = candidate_docs.select(document_key(), text_or_empty().alias("text"))
    content = ascii_lower(col("text")).cast("binary")
    contents = texts.join(candidates, "doc").withColumn("content", content).drop("text")
    chunks = materialize(_split_into_chunks(contents, chunk_bytes)).withColumn(
        "place", struct("leader", "start")
    )
    leader_chunks = chunks.filter(col("doc") == col("leader")).groupBy("place")
    chunk_pairs = salted_lookup(
        chunks,
        leader_chunks.agg(first("chunk").alias("original")),
        "place",
        spread_by=["doc"],
    )
    all_chunks_match = bool_and(col("chunk") == col("original"))
    return chunk_pairs.groupBy(*candidates.columns).agg(all_chunks_match.alias("equal"))
