"""Row identity and comparison: fingerprints, deterministic ids and field-level diffs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    when,
)


def fingerprint(*values: Column) -> Column:
    """Hash string or binary values into a 32-byte SHA-256 key for joins and streaming state.

    Each value is length-prefixed, so null differs from empty and ("ab", "c") from
    ("a", "bc").
    """
    parts = []
    for value in values:
        data = value.cast("binary")
        length = coalesce(F.length(data), lit(-1)).cast("string")
        parts += [concat(length, lit(":")).cast("binary"), coalesce(data, lit(b""))]
    return unhex(sha2(concat(*parts), 256))


def deterministic_uuid(*values: Column) -> Column:
    """Return a version 8 UUID (RFC 9562) that depends only on the values."""
    hex_digest = lower(F.hex(fingerprint(*values)))
    return regexp_replace(
        hex_digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in the given order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the names of the ``fields`` that differ between two structs (null-safe)."""
    return matching_condition_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in fields}
    )
