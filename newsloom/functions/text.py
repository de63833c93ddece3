"""Per-row text features for articles: tokens, named entities and readability."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sort_array,
    when,
)

# Any Unicode letter. Listing a-z first skips the Unicode category lookup for the most common ones.
LETTER = r"[a-z\p{L}]"
ENTITY_PATTERN = r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++"
SENTENCE_END = r"[.!?]+"


def article_text() -> Column:
    """Concatenate the title and description with a space, treating null as empty."""
    empty = lit("")
    return concat(coalesce("title", empty), lit(" "), coalesce("description", empty))


def tokenize(text: Column, min_length: int = 1) -> Column:
    """Extract lowercase tokens of at least ``min_length`` consecutive Unicode letters."""
    return regexp_extract_all(lower(text), lit(f"{LETTER}{{{min_length},}}"), 0)


def named_entities(text: Column) -> Column:
    """Extract the sorted, distinct sequences of two or more capitalised words.

    The pattern uses possessive quantifiers, so sequences of any length match without recursion.
    """
    return sort_array(array_distinct(regexp_extract_all(text, lit(ENTITY_PATTERN), 0)))


def letter_count(tokens: Column) -> Column:
    return length(concat_ws("", tokens)).cast("long")


def sentence_count(text: Column) -> Column:
    """Count the runs of sentence-ending punctuation, with a minimum of one."""
    return greatest(regexp_count(text, lit(SENTENCE_END)), lit(1)).cast("long")


def readability_index(letters: Column, words: Column, sentences: Column) -> Column:
    """Compute the Automated Readability Index (Senter and Smith, 1967); null for zero words."""
    return when(words > 0, 4.71 * letters / words + 0.5 * words / sentences - 21.43)
