"""Deduplicate passages by hashing sliding spans of sentences."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from newsloom.llm.batches import as_strings, batched_text_udf
from newsloom.llm.documents import document_key, text_or_empty, join_document_results
from newsloom.operators.groups import find_skewed_keys, salted_join
from newsloom.scratch import materialize

# A line break, a full-width terminator, or a terminator plus any closing quotes and whitespace.
_SENTENCE_END = re.compile(r"""[\n。！？.!?…](?:(?<=[\n。！？])\s*|["')\]”’»]*\s+)""")
_SPACED_WORD = re.compile(r"\S+\s*")


@dataclass(frozen=True)
class SpanRule:
    """Defines the length of the span that starts at each sentence.

    A span normally covers ``sentences`` sentences. It is extended to reach ``min_words``, because
    short sentences repeat by chance, and ends early at ``enough_words``, because long ones don't.

    Each text is segmented twice. One segmentation treats a line break as a sentence boundary, as
    after a heading. The other does not, as in wrapped prose, and uses winnowing to split
    unpunctuated passages of more than ``run_on_words`` words, such as transcripts or tables. The
    segments are short enough that any two occurrences of such a passage share a span, regardless
    of the surrounding text.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    run_on_words: int = 50

    def spans(self, text: str) -> list[tuple[bytes, int, int]]:
        """Return each span's 128-bit hash, start and end. The hash ignores case and whitespace."""
        segmentations = self._readings(text)
        boundaries = sorted(set().union(*segmentations))
        segments = [
            text[start:end].lower().split() for start, end in pairwise(boundaries)
        ]
        normalized = [" ".join(words).encode() for words in segments]
        word_offsets = np.array([0, *map(len, segments)]).cumsum()
        byte_offsets = np.array([0, *map(len, normalized)]).cumsum() + np.arange(
            len(boundaries)
        )

        span_ranges = set()
        for segmentation in segmentations:
            indices = np.array(boundaries).searchsorted(segmentation)
            # For scripts written without spaces, count twelve bytes as one word.
            lengths = np.maximum(
                np.diff(word_offsets[indices]),
                (np.diff(byte_offsets[indices]) - 1) // 12,
            )
            span_ranges.update(
                zip(indices.tolist(), indices[self._span_ends(lengths)].tolist())
            )

        normalized_text = b" ".join(normalized)
        offsets = byte_offsets.tolist()
        return [
            (
                xxh3_128_digest(normalized_text[offsets[start] : offsets[end] - 1]),
                boundaries[start],
                boundaries[end],
            )
            for start, end in sorted(span_ranges)
        ]

    def _readings(self, text: str) -> set[tuple[int, ...]]:
        """Return each distinct segmentation as its sentence start offsets plus the text length."""
        text_start = len(text) - len(text.lstrip())
        terminators = {
            match.end(): text[match.start()]
            for match in _SENTENCE_END.finditer(text, text_start)
        }
        line_boundaries = {text_start, len(text), *terminators}
        prose_boundaries = {
            text_start,
            len(text),
            *[offset for offset, char in terminators.items() if char != "\n"],
        }
        max_words = self.run_on_words
        window_size = max(1, (max_words - self.enough_words + 1) // 2)
        for start, end in pairwise(sorted(prose_boundaries)):
            if end - start > 2 * max_words and len(text[start:end].split()) > max_words:
                prose_boundaries.update(
                    start + offset for offset in _winnow(text[start:end], window_size)
                )
        return {tuple(sorted(line_boundaries)), tuple(sorted(prose_boundaries))}

    def _span_ends(self, lengths: np.ndarray) -> np.ndarray:
        """Return the exclusive end index for each sentence that starts a complete span."""
        end_offsets = lengths.cumsum()
        indices = np.arange(len(lengths))
        min_ends = (
            np.maximum(
                end_offsets.searchsorted(end_offsets - lengths + self.min_words),
                indices,
            )
            + 1
        )
        max_ends = (
            end_offsets.searchsorted(end_offsets - lengths + self.enough_words) + 1
        )
        ends = np.maximum(min_ends, np.minimum(indices + self.sentences, max_ends))
        return ends[ends <= len(lengths)]


def _winnow(sentence: str, window_size: int) -> list[int]:
    """Return the start offsets of the words with the minimum hash in any sliding window."""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, sentence.lower().split())), np.uint32
    )
    starts = np.array([0, *map(len, _SPACED_WORD.findall(sentence))]).cumsum()
    min_indices = sliding_window_view(hashes, window_size).argmin(axis=1)
    return np.unique(starts[min_indices + np.arange(len(min_indices))]).tolist()


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a duplicate of an earlier span.

    Occurrences are ordered by id and then position, so duplicates within a text are removed too.
    ``text`` holds the remaining text, ``removed`` lists the ``start`` and ``end`` of each removed
    range as code point offsets into the original, and ``n_removed_chars`` is their total length.
    Only hashes are joined across the corpus; first occurrences are found by aggregation, and
    skewed hashes are salted. If a passage starts or ends mid-sentence, that sentence is kept; for
    a run-on sentence, only the segment at the passage boundary is kept.

    Null, empty and duplicate-free texts are unchanged; a copy of an earlier text becomes empty.
    Rows with the same id and text count as one document and are not deduplicated against each
    other. Null ids sort first, and a text hash breaks ties between different texts with the same
    id. Empty input returns no rows. Result columns overwrite columns of the same name.
    """
    spans_udf = batched_text_udf(
        lambda texts: [rule.spans(text) for text in as_strings(texts)],
        "array<struct<hash: binary, start: int, end: int>>",
    )
    keyed_docs = docs.select(document_key(), text_or_empty().alias("text"))
    spans = materialize(keyed_docs.select("doc", inline(spans_udf("text"))))

    position = struct("doc", "start")
    hash_stats = spans.groupBy("hash").agg(
        count("*").alias("rows"), F.min(position).alias("first")
    )
    duplicate_hashes = materialize(hash_stats.filter(col("rows") > 1))
    skewed_keys = find_skewed_keys(duplicate_hashes.select("hash", "rows"))
    running_max_end = F.max("end").over(Window.partitionBy("doc").orderBy("start"))
    cuts = materialize(
        salted_join(
            spans, duplicate_hashes, "hash", ["doc", "start"], skewed_keys, "inner"
        )
        .filter(position != col("first"))
        .withColumn("end", running_max_end)
        .groupBy("doc")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        .select("doc", _merge_spans(col("spans")).alias("cuts"))
    )
    remove_spans_udf = batched_text_udf(_remove_spans_batch, "string")

    def build_result_columns(match: Column) -> dict[str, Column]:
        removed = coalesce(match["cuts"], array())
        # Avoid sending unchanged texts to the Python worker.
        udf_input = when(match.isNull(), "").otherwise(text_or_empty())
        return {
            "text": when(match.isNull(), col("text")).otherwise(
                remove_spans_udf(udf_input, removed)
            ),
            "removed": removed,
            "n_removed_chars": aggregate(
                removed,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }

    return join_document_results(docs, document_key(), cuts, build_result_columns)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Input must be sorted, with non-decreasing ends."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return arrays_zip(
        start_spans["start"].alias("start"), end_spans["end"].alias("end")
    )


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> list[str]:
    return [
        _remove_spans(text, spans)
        for text, spans in zip(as_strings(texts), cuts.to_pylist())
    ]


def _remove_spans(text: str, cuts: list[dict]) -> str:
    """Remove the spans in ``cuts``, keeping a span's trailing line break as a separator."""
    segments, cursor = [], 0
    for span in cuts:
        segment = text[cursor : span["start"]]
        removed = text[span["start"] : span["end"]]
        if span["end"] == len(text):
            segment = segment.rstrip()
        elif (
            segment
            and "\n" in _trailing_whitespace(removed)
            and "\n" not in _trailing_whitespace(segment)
        ):
            segment = segment.rstrip() + _trailing_whitespace(removed)
        segments.append(segment)
        cursor = span["end"]
    return "".join(segments) + text[cursor:]


def _trailing_whitespace(text: str) -> str:
    return text[len(text.rstrip()) :]
