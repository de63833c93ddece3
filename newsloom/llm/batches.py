"""Helpers for processing Arrow batches of text on executors with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use about 30 times as much memory as the input text.
_SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened into one array."""

    values: pa.Array
    owners: np.ndarray  # index of each word's parent text
    counts: np.ndarray  # word count of each text


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    return TokenizedTexts(
        tokens.flatten().filter(non_empty),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. ``parent_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), values
    )


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices that exceed ``target_size`` by less than their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def batched_text_udf(
    kernel: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on about 1 MiB of its first argument at a time.

    That argument must be a string or binary column without nulls. The kernel takes Arrow arrays
    and returns an array or a list of the SQL type ``return_type``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_size(
            pc.binary_length(columns[0]).to_numpy(), _SLICE_BYTES
        ):
            chunk = kernel(*(column[row_slice] for column in columns))
            chunks.append(
                pa.array(chunk, arrow_type)
                if isinstance(chunk, list)
                else chunk.cast(arrow_type)
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, return_type)
