"""Column expressions for documents and helpers for joining operator results back to them."""

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from newsloom.operators.groups import salted_join
from newsloom.schemas import make_unique_column_name

type ResultColumns = Callable[[Column], dict[str, Column]]

# A run of ASCII letters, digits and any non-ASCII characters.
_PLAIN_WORD = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"

# Maximum number of 64-bit words in the ``prefilter_documents`` bitmap.
_BITMAP_WORDS = 1 << 20


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the faster built-in for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def plain_words(text: Column) -> Column:
    """Tokenize on ASCII whitespace and punctuation, lowercasing A-Z."""
    return regexp_extract_all(ascii_lower(text), lit(_PLAIN_WORD), 0)


def count_plain_words(text: Column) -> Column:
    return regexp_count(text, lit(_PLAIN_WORD)).cast("long")


def is_blank() -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return ~text_or_empty().rlike(r"\S")


def document_key() -> Column:
    """Build ``doc``, a non-null composite key of id and text hash that sorts by id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def with_derived_columns(
    docs: DataFrame, value: Column, result_columns: ResultColumns
) -> DataFrame:
    """Add ``result_columns`` derived from a single expensive expression, ``value``."""
    temp_col = make_unique_column_name("_value", docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(result_columns(col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    result_columns: ResultColumns,
    popular: Mapping[int, int] | None = None,
    spread_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Left join ``results`` to the documents and add the derived ``result_columns``.

    The first column of ``results`` must be unique and is joined to ``key``. ``result_columns``
    receives the remaining columns as a struct, which is null for unmatched documents.
    ``popular`` identifies the skewed join keys.
    """
    key_col = make_unique_column_name("_key", docs)
    result_col = make_unique_column_name("_found", docs)
    result_key, *value_cols = results.columns
    lookup = results.select(
        col(result_key).alias(key_col), struct(*value_cols).alias(result_col)
    )
    joined = salted_join(
        docs.withColumn(key_col, key), lookup, key_col, spread_by, popular or {}
    )
    return joined.withColumns(result_columns(col(result_col))).drop(key_col, result_col)


def prefilter_documents(docs: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Keep documents that may match a ``doc`` in ``target_keys``, to reduce a later join's shuffle.

    Uses a broadcast bitmap of bounded size (a single-hash Bloom filter). False positives increase
    as it fills, but there are no false negatives.
    """

    def word_index(key: Column) -> Column:
        return pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS))

    def bit_mask(key: Column) -> Column:
        offset = pmod(xxhash64(key), lit(64)).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), offset)

    index_col = make_unique_column_name("_word", docs)
    bits_col = make_unique_column_name("_bits", docs)
    keys_by_word = target_keys.groupBy(word_index(col("doc")).alias(index_col))
    bitmap = broadcast(keys_by_word.agg(bit_or(bit_mask(col("doc"))).alias(bits_col)))
    key = document_key()
    is_set = (word_index(key) == col(index_col)) & (
        bit_mask(key).bitwiseAND(col(bits_col)) != 0
    )
    return docs.join(bitmap, is_set, "left_semi")


def apply_preserving_schema(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` and return its rows and texts with exactly the columns of ``docs``.

    Only id and text are exposed to ``step``. Other columns are nested in a struct, so result
    columns with the same name can't overwrite them.
    """
    passthrough = struct("*").dropFields("text").alias("others")
    transformed = step(docs.select("doc_id", "text", passthrough))
    columns = [
        (col("text") if name.lower() == "text" else col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return transformed.select(*columns)
