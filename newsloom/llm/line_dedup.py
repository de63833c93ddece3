"""Deduplicate lines across documents in batches, using only built-in Spark functions.

A line's dedup key is the line trimmed of ASCII whitespace and ASCII-lowercased. Each batch is
merge-anti-joined against sorted runs of previously seen key hashes. Each new key is assigned to
the document with the largest id in the batch that contains it; all other lines are duplicates.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from newsloom.functions.arrays import evaluate_once
from newsloom.llm.documents import (
    ascii_lower,
    document_key,
    text_or_empty,
    join_document_results,
)
from newsloom.llm.sorted_runs import SortedRuns
from newsloom.operators.groups import find_skewed_keys, salted_join
from newsloom.scratch import materialize, create_scratch_folder

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the largest id.

    Only keys of at least ``min_chars`` code points are considered. Replaces ``text`` with the
    remaining lines and adds ``n_lines`` (the original count) and ``n_dropped``. The corpus is
    added to the sorted runs in ``batches`` id ranges, in descending order; the batch count doesn't
    affect the result. Only duplicates are counted afterwards, and texts are shuffled at most once,
    to join them with the line numbers to drop.

    A null or empty text counts as one empty line and is left unchanged. A text with all its lines
    dropped becomes empty. Rows with the same id and text count as one document. Null ids sort
    lowest, and ties between different texts with the same id are broken by text hash. Empty input
    returns no rows. Output columns overwrite existing columns of the same name.
    """
    spark = docs.sparkSession
    lines = materialize(_hash_lines(docs, min_chars))
    seen_hashes = SortedRuns(spark, create_scratch_folder(spark, "lines"))
    first_seen = [
        seen_hashes.add(batch_id, _max_doc_per_hash(batch))
        for batch_id, batch in enumerate(_split_by_id_range(lines, batches))
    ]
    duplicates = materialize(
        _find_duplicate_lines(lines, reduce(DataFrame.union, first_seen))
    )

    doc_counts = duplicates.groupBy("hash").agg(count_distinct("doc").alias("others"))
    common_hashes = materialize(doc_counts.filter(col("others") + 1 >= min_docs))
    lines_to_drop = salted_join(
        duplicates,
        common_hashes,
        "hash",
        ["doc"],
        find_skewed_keys(common_hashes),
        "inner",
    )
    return _remove_lines(docs, lines_to_drop)


def drop_seen_lines(
    batch: DataFrame, batch_id: int, seen_hashes: SortedRuns, min_chars: int = 20
) -> DataFrame:
    """Incrementally deduplicate a batch by dropping lines already seen in another document.

    Earlier batches are never updated, so a line is kept in the first batch that contains it, in
    the document with the largest id. Replaying a ``batch_id`` is idempotent, making this suitable
    for ``foreachBatch``. See ``drop_common_lines`` for output columns and edge cases.
    """
    lines = _hash_lines(batch, min_chars)
    return _remove_lines(
        batch,
        _find_duplicate_lines(
            lines, seen_hashes.add(batch_id, _max_doc_per_hash(lines))
        ),
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc``, ``line`` number and 128-bit ``hash`` for keys of at least ``min_chars``."""
    keys = transform(_split_lines(), lambda line: btrim(line, lit(_WHITE_SPACE)))
    digest = unhex(substring(sha2(ascii_lower(col("key")), 256), 1, 32))
    return (
        docs.select(document_key(), "text")
        .select("doc", posexplode(keys).alias("line", "key"))
        .filter(length("key") >= min_chars)
        .select("doc", "line", digest.alias("hash"))
    )


def _split_by_id_range(lines: DataFrame, max_batches: int) -> Iterator[DataFrame]:
    """Yield up to ``max_batches`` similarly sized batches by descending id range, nulls last."""
    doc_id = col("doc.doc_id")
    quantiles = [i / max_batches for i in range(max_batches)]
    _, *boundaries = lines.agg(percentile_approx(doc_id, quantiles)).first()[0] or [
        None
    ]
    for boundary in sorted(set(boundaries), reverse=True):
        yield lines.filter(doc_id > boundary)
        lines = lines.filter(doc_id.isNull() | (doc_id <= boundary))
    yield lines


def _max_doc_per_hash(lines: DataFrame) -> DataFrame:
    return lines.groupBy("hash").agg(F.max("doc").alias("doc"))


def _find_duplicate_lines(lines: DataFrame, first_seen: DataFrame) -> DataFrame:
    return lines.join(first_seen, ["hash", "doc"], "left_anti")


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    def build_output_columns(result: Column) -> dict[str, Column]:
        def rebuild_text(lines: Column) -> Column:
            keep_indices = array_except(
                sequence(lit(0), size(lines) - 1), result["lines"]
            )
            return array_join(transform(keep_indices, lambda i: get(lines, i)), "\n")

        is_unchanged = result.isNull()
        return {
            "text": when(is_unchanged, col("text")).otherwise(
                evaluate_once(_split_lines(), rebuild_text)
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": when(is_unchanged, 0)
            .otherwise(size(result["lines"]))
            .cast("long"),
        }

    dropped_by_doc = lines_to_drop.groupBy("doc").agg(
        collect_set("line").alias("lines")
    )
    return join_document_results(
        docs, document_key(), dropped_by_doc, build_output_columns
    )
