"""Multi-pattern matching (Wu and Manber, 1994) over words instead of characters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.batches import as_bytes, slice_by_size, split_words

_BLOCK_WORDS = 3

# The text is split into lanes with independent cursors so that NumPy can vectorize the scan.
_LANE_WORDS = 128

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ALL_BITS = np.uint64(2**64 - 1)


class WordStream:
    """The concatenated words of several texts. Word blocks are hashed on demand."""

    def __init__(self, texts: pa.Array):
        normalized = pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts)],
            pa.binary(),
        )
        self.words, self.owners, self.counts = split_words(normalized.view(pa.string()))
        self.firsts = np.cumsum(self.counts) - self.counts
        self._offsets = np.r_[0, np.cumsum(pc.binary_length(self.words).to_numpy())]
        padded = bytes(self.words.buffers()[2] or b"") + bytes(8)
        self._eight_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def block_hashes(self, starts: np.ndarray, block_words: int) -> np.ndarray:
        """Return a 32-bit hash of each block's byte length and its first and last eight bytes."""
        begin = self._offsets[starts]
        end = self._offsets[starts + block_words]
        length = (end - begin).astype(np.uint64)
        mask = _ALL_BITS >> (64 - 8 * np.minimum(length, 8))
        head = ((self._eight_bytes[begin] & mask) + length) * _HASH_MULTIPLIER
        tail = self._eight_bytes[np.maximum(end - 8, begin)] & mask
        return ((head ^ head >> 32 ^ tail) * _HASH_MULTIPLIER) >> 32


class Patterns:
    """The shift table and suffix buckets for patterns of the same ``length``.

    Each pattern is the word sequence in ``stream`` that begins at one of ``starts``.
    """

    def __init__(self, stream: WordStream, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        self._words = stream.words

        max_shift = min(length - self._block + 1, 255)
        num_blocks = min(len(starts) * max_shift, len(stream.words))
        self._shifts = np.full(1 << (16 * num_blocks).bit_length(), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._last_block_slots(stream, starts - shift)] = shift

        keys = self._bucket_keys(stream, starts)
        order = np.argsort(keys, kind="stable")
        keys, starts, text_ids = (
            keys[order],
            starts[order],
            stream.owners[starts[order]],
        )
        # Deduplicate patterns within a text to avoid one comparison per repetition.
        duplicates = np.flatnonzero((np.diff(keys) == 0) & (np.diff(text_ids) == 0))
        duplicates = duplicates[
            self._equal(stream, starts[duplicates], starts[duplicates + 1])
        ]
        self._keys, self._starts, self._owners = (
            np.delete(values, duplicates) for values in (keys, starts, text_ids)
        )

    def occurrences(
        self, stream: WordStream
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of match positions in ``stream`` with each pattern's source text index."""
        candidates = self.stops(stream)
        keys = self._bucket_keys(stream, candidates)
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for chunk in slice_by_size(sizes, 1 << 18):
            positions = np.repeat(candidates[chunk], sizes[chunk])
            offsets = np.cumsum(sizes[chunk]) - sizes[chunk]
            pattern_ids = np.repeat(
                bucket_starts[chunk] - offsets, sizes[chunk]
            ) + np.arange(len(positions))
            matches = self._equal(stream, positions, self._starts[pattern_ids])
            yield positions[matches], self._owners[pattern_ids[matches]]

    def stops(self, stream: WordStream) -> np.ndarray:
        """Return the candidate match positions that the shift table can't rule out."""
        end = len(stream.words) - self.length + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._last_block_slots(stream, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        positions = np.concatenate(candidates)
        return positions[
            stream.owners[positions] == stream.owners[positions + self.length - 1]
        ]

    def _last_block_hashes(self, stream: WordStream, starts: np.ndarray) -> np.ndarray:
        return stream.block_hashes(starts + self.length - self._block, self._block)

    def _last_block_slots(self, stream: WordStream, starts: np.ndarray) -> np.ndarray:
        return self._last_block_hashes(stream, starts) & (len(self._shifts) - 1)

    def _bucket_keys(self, stream: WordStream, starts: np.ndarray) -> np.ndarray:
        """Return keys that bucket patterns by suffix hash and sort each bucket by prefix hash."""
        prefix_hashes = stream.block_hashes(starts, self._block)
        return self._last_block_hashes(stream, starts) << 32 | prefix_hashes

    def _equal(
        self, stream: WordStream, positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each index i where ``positions[i]`` exactly matches the pattern at ``starts[i]``."""
        matches = np.arange(len(positions))
        for offset in range(self.length):
            words = stream.words.take(positions[matches] + offset)
            is_equal = pc.equal(words, self._words.take(starts[matches] + offset))
            matches = matches[is_equal.to_numpy(zero_copy_only=False)]
        return matches


def build_window_patterns(texts: pa.Array, window_size: int) -> list[Patterns]:
    """Build a pattern for each window of ``window_size`` words; a shorter text is one pattern.

    Each length gets its own tables, since one short pattern would reduce the shifts for all others.
    """
    stream = WordStream(texts)
    lengths = np.minimum(stream.counts, window_size)[stream.owners]
    ends = (stream.firsts + stream.counts)[stream.owners]
    starts = np.flatnonzero(np.arange(len(lengths)) + lengths <= ends)
    return [
        Patterns(stream, starts[lengths[starts] == length], length)
        for length in np.unique(lengths[starts]).tolist()
    ]
