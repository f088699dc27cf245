"""Tokenize batches of texts into hashed words without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    GOLDEN_RATIO,
    hashes_to_keys,
    sizes_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)

# Maximum bytes of text that a task processes at once. A longer text gets its own chunk.
CHUNK_BYTES = 4 << 20
_BYTES_PER_ROW = 16
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Tokenization modes, as byte translation tables that map each separator to a space.
VERBATIM = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split ``texts`` into words. Null texts are treated as empty."""
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        raw, offsets = text_bytes(padded)
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = data != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, offsets[:-1] + 1, starts, ends, np.searchsorted(starts, offsets)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        sizes = self.ends - self.starts
        if prefix_bytes:
            sizes = np.minimum(sizes, prefix_bytes)
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = lanes[starts] & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(content + remaining_bytes.view(np.uint64) * GOLDEN_RATIO)

        hashes = hash_lanes(self.starts, sizes)
        long_word_indices = np.flatnonzero(sizes > 8)
        extra_lane_counts = (sizes[long_word_indices] - 1) // 8
        lane_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), extra_lane_counts
        )
        word_indices = np.repeat(long_word_indices, extra_lane_counts)
        extra_hashes = hash_lanes(
            self.starts[word_indices] + lane_offsets, sizes[word_indices] - lane_offsets
        )
        hashes[long_word_indices] += np.add.reduceat(
            extra_hashes, sizes_to_offsets(extra_lane_counts)[:-1]
        )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    def byte_spans(
        self, text_indices: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        """Convert word spans to a two-row array of start and end byte offsets, relative to each span's text."""
        return (
            np.array([self.starts[span_starts], self.ends[span_ends - 1]])
            - self.text_starts[text_indices]
        )


def ngram_hashes(
    hashes: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93
) -> np.ndarray:
    """Return a hash key for each n-gram of ``length`` words. A different odd ``base`` gives independent keys."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    acc = hashes[:n_ngrams].copy()
    for offset in range(1, length):
        acc *= np.uint64(base)
        acc += hashes[offset : offset + n_ngrams]
    return hashes_to_keys(mix64(acc))


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, which must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_point_offsets(
    texts: pa.StringArray, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within the texts at ``text_indices`` to code point offsets."""
    data, text_offsets = text_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    starts = text_offsets[text_indices]
    return (
        byte_offsets
        - continuations.searchsorted(starts + byte_offsets)
        + continuations.searchsorted(starts)
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of up to roughly ``chunk_bytes`` each, without splitting a text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + chunk_bytes
        end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, end)
        start = end


def chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split batches of texts into arrays of bounded size, preserving order."""
    return (
        texts[chunk_slice]
        for texts in batches
        for chunk_slice in chunk_slices(texts, chunk_bytes)
    )


def map_texts(
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], result_type: str
) -> Column:
    """Apply ``function`` to the ``text`` column as an Arrow UDF, called once per task with an iterator of chunks."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return function(chunks(batches))

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)(F.col("text").cast("string"))
