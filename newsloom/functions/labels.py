"""Column expressions for article tags, categories and retention tiers."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    split,
    transform,
    trim,
    when,
)

from newsloom.functions.payloads import parse_json
from newsloom.functions.times import timestamp_literal
from newsloom.schemas import STRING_ARRAY
from newsloom.settings import Retention

# The allowed article categories.
CATEGORIES = (
    "politics",
    "sports",
    "technology",
    "business",
    "entertainment",
    "health",
    "science",
    "general",
    "other",
)

TIERS = ("hot", "warm", "cold", "expired", "unknown")


def empty_tags() -> Column:
    return array().cast(STRING_ARRAY)


def parse_tags(text: Column) -> Column:
    """Parse tags as a JSON array, falling back to trimmed comma-separated values. Never null."""
    return coalesce(
        when(text.contains("["), parse_json(text, STRING_ARRAY)),
        when(trim(text) != "", transform(split(text, ","), lambda tag: trim(tag))),
        empty_tags(),
    )


def clean_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty ones."""
    normalized = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(normalized, lambda tag: tag != ""))


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def normalize_category(category: Column) -> Column:
    """Trim and lowercase the category, returning null if it is not in ``CATEGORIES``."""
    normalized = lower(trim(category))
    return when(normalized.isin(*CATEGORIES), normalized)


def normalized_category(category: Column) -> Column:
    """Normalize the category, mapping unknown values to ``other`` and preserving nulls."""
    return when(
        category.isNotNull(), coalesce(normalize_category(category), lit("other"))
    )


def retention_tier(published: Column, clock: datetime, retention: Retention) -> Column:
    """Return the first tier whose cutoff is met. Future timestamps are hot; null is ``unknown``."""
    tier = when(published.isNull(), "unknown")
    for name, cutoff in retention.tier_limits(clock).items():
        tier = tier.when(published >= timestamp_literal(cutoff), name)
    return tier.otherwise("expired")
