"""Match token arrays against a dictionary of any size."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from newsloom.functions.text import LETTER
from newsloom.operators.groups import salted_lookup
from newsloom.schemas import LONG, record
from newsloom.scratch import checkpoint_rows

MAX_INLINE_ENTRIES = 20_000
MAX_INLINE_LABELS = 64


class Dictionary:
    """A lookup table with a ``token`` column and an optional ``label``, such as a weight or topic.

    Tokens match exactly, and duplicate entries count once. A dictionary within the size limits is
    inlined into the query plan as hash sets, so matching needs no shuffle. A larger one is joined
    to the articles' tokens instead, with the same result.
    """

    def __init__(
        self,
        entries: DataFrame,
        label: str | None = None,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        # Only single-word entries can match a token. Dropping the rest also guarantees that the
        # tokens inlined as SQL contain only letters.
        self._entries = entries.filter(col("token").rlike(rf"^{LETTER}+\z")).select(
            "token", (col(label) if label else lit(True)).alias("label")
        )
        self._inline = _tokens_by_label(self._entries.dropna(), max_inline)

    def with_hits(self, df: DataFrame, tokens_col: str, into: str) -> DataFrame:
        """Add ``into``, an array of (label, hits) structs counting the matching tokens per label.

        The array is sorted by label and omits labels with no matches.
        """
        hits_type = ArrayType(
            record(label=self._entries.schema["label"].dataType, hits=LONG)
        )
        if self._inline is None:
            indexed, matches = self._join(df, tokens_col)
            hit_counts = matches.groupBy("_row", "label").agg(count("*").alias("hits"))
            hits = sort_array(collect_list(struct("label", "hits"))).alias(into)
            joined = indexed.join(hit_counts.groupBy("_row").agg(hits), "_row", "left")
            return joined.withColumn(
                into, coalesce(into, array().cast(hits_type))
            ).drop("_row")
        counts = [
            struct(lit(label), size(_filter_by_membership(into, "IN", words)))
            for label, words in sorted(self._inline.items())
        ]
        hits = F.filter(array(*counts).cast(hits_type), lambda entry: entry["hits"] > 0)
        # Prefilter to dictionary tokens so that each per-label filter scans only a few.
        matched_tokens = _filter_by_membership(
            tokens_col, "IN", set().union(*self._inline.values())
        )
        return df.withColumn(into, matched_tokens).withColumn(into, hits)

    def remove_from(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Remove dictionary words from an array column, preserving token order."""
        if self._inline is not None:
            words = set().union(*self._inline.values())
            return df.withColumn(
                tokens_col, _filter_by_membership(tokens_col, "NOT IN", words)
            )
        indexed, matches = self._join(df, tokens_col)
        matches_by_row = matches.groupBy("_row").agg(
            collect_set("token").alias("_listed")
        )
        unmatched = F.filter(
            tokens_col, lambda word: ~array_contains("_listed", word).eqNullSafe(True)
        )
        joined = indexed.join(matches_by_row, "_row", "left")
        return joined.withColumn(tokens_col, unmatched).drop("_row", "_listed")

    def _join(self, df: DataFrame, tokens_col: str) -> tuple[DataFrame, DataFrame]:
        """Return the input with a ``_row`` id, and a DataFrame of (_row, token, label) matches."""
        indexed = checkpoint_rows(df.withColumn("_row", monotonically_increasing_id()))
        occurrences = indexed.select("_row", explode(tokens_col).alias("token"))
        matches = salted_lookup(
            occurrences, self._entries.distinct(), "token", spread_by=["_row"]
        )
        return indexed, matches.filter(col("label").isNotNull())


def _tokens_by_label(entries: DataFrame, limit: int) -> dict[object, set[str]] | None:
    """Collect tokens by label, or return None if too many. Fetches at most ``limit`` + 1 rows."""
    rows = entries.take(limit + 1)
    by_label: dict[object, set[str]] = {}
    for token, label in rows:
        by_label.setdefault(label, set()).add(token)
    return (
        by_label if len(rows) <= limit and len(by_label) <= MAX_INLINE_LABELS else None
    )


def _filter_by_membership(column: str, operator: str, words: Iterable[str]) -> Column:
    """Filter an array with IN or NOT IN, built as SQL to avoid one JVM call per word.

    The empty string, which is never a token, keeps the SQL valid when ``words`` is empty.
    """
    in_list = ", ".join(f"'{word}'" for word in ["", *sorted(words)])
    return expr(f"filter(`{column}`, word -> word {operator} ({in_list}))")
