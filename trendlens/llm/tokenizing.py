"""Tokenize documents with a ``tokenizers`` file and split the token IDs into pieces of bounded length."""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trendlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from trendlens.llm.packets import estimate_text_bytes
from trendlens.llm.words import chunk_slices, from_bytes, text_bytes

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Each task builds its own word cache, so it should get at least this much text to amortize the cost.
_TASK_BYTES = 256 << 20
_REMEMBERED_BYTES = 64 << 20
_CHUNK_BYTES = 2 << 20
_ENCODE_BYTES = 8 << 10


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and split into pieces of at most ``max_length`` tokens.

    Only a document's first piece may be shorter. Each output row has ``doc_id``, the zero-based ``piece`` index,
    its ``start`` offset in the document, its ``length`` and its ``ids`` as little-endian uint32 values.
    Null text is treated as empty. Every row is tokenized, including duplicates and rows with a null ID.
    The tokenizer file is read on the driver.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Tokenizer.from_file(tokenizer_path).to_str())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for chunk in (
            batch[part]
            for batch in batches
            for part in chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            ids, offsets = encoder.encode(chunk["text"])
            yield _pieces(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_length,
            )
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_partitions = max(
        sc.defaultParallelism, math.ceil(estimate_text_bytes(texts) / _TASK_BYTES)
    )
    return texts.coalesce(n_partitions).mapInArrow(tokenize, _PIECE_SCHEMA)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = offsets_to_parent_indices(sizes_to_offsets(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": from_bytes(
                ids.astype("<u4", copy=False),
                4 * sizes_to_offsets(ends - starts),
                pa.binary(),
            ),
        }
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token IDs of each distinct word without changing the output.

    A byte-level tokenizer never merges a visible character with a following space or newline, or
    a letter with a following comma or period, so texts can safely be split there. With any other
    kind of tokenizer, texts are not split. The cache is cleared when it exceeds its size limit.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or set(token.content) & set(" \n,.")
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if (
            self._words.nbytes + self._bounds.nbytes + self._ids.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        data, text_offsets = text_bytes(texts.cast(pa.string()).fill_null(""))
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split[1:-1] = _find_safe_splits(data)
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = pc.dictionary_encode(from_bytes(data, split_offsets))
        cache_indices = self._entries(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        sizes = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        ids = self._ids.take(concat_ranges(starts.take(codes), sizes.take(codes)))
        return (
            ids,
            sizes_to_offsets(sizes.take(codes))[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )

    def _forget(self) -> None:
        self._words, self._bounds, self._ids = (
            pa.array([], pa.string()),
            sizes_to_offsets([]),
            np.empty(0, np.uint32),
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        words = words.take(misses)
        ids = [self._ids]
        sizes = [self._bounds[:0]]
        for part in chunk_slices(words, _ENCODE_BYTES):
            word_batch = words[part].to_pylist()
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.cumsum(np.concatenate(sizes))
        )
        self._ids = np.concatenate(ids)
        return cache_indices[:-1]


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of whether the text can safely be split after each byte, excluding the last."""
    before, after = data[:-1], data[1:]
    is_visible = before - np.uint8(ord("!")) <= ord("~") - ord("!")
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (after == ord(",")) | (after == ord("."))
    return is_visible & is_whitespace | is_letter & is_punctuation
