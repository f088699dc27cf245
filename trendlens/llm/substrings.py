"""Deduplicate substrings across documents using fixed-block anchors.

1. *Index.* Split each document into non-overlapping blocks of half a window, rounded up. Every window
   then contains at least one complete block.
2. *Probe.* Look up every block-length n-gram in the block index. Each match is an anchor.
3. *Extend.* Extend each anchor to every full window that contains it. A window is a duplicate if it
   also occurs in an earlier document. Overlapping or adjacent duplicate windows are merged into
   maximal spans.

Windows are compared by 95-bit fingerprints rather than pairwise, so the cost is linear, not quadratic,
in the number of documents that share a passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    KeySet,
    Records,
    sizes_to_offsets,
    list_array,
    struct_array,
)
from trendlens.llm.shards import SHARD_BYTES, Shards
from trendlens.llm.words import VERBATIM, Words, from_bytes, text_bytes, ngram_hashes

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, source_doc_id: long>>"
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_CHECK_BASE = 0xA0761D6478BD642F


def deduplicate_substrings(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input,
    so the first document containing a passage keeps all its occurrences. Retained text keeps its spacing.

    Adds ``n_words``, ``n_removed`` and ``repeats``, which lists the ``start`` and exclusive ``end`` of each
    removed span as zero-based word offsets, along with the earliest document that shares part of it.
    Existing columns with these names are overwritten, and all others pass through.

    Null and empty texts, and texts shorter than ``window``, are unchanged. Rows with the same ID are not
    deduplicated against each other. Null IDs sort last. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    input_df = docs.drop("n_words", "n_removed", "repeats").select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct("*").dropFields("text").alias("others"),
    )
    shards = Shards(input_df, shard_bytes)
    block = (window + 1) // 2
    anchors = shards.totals(
        partial(_emit_blocks_and_probes, block, shards.short_key_mask),
        ["key"],
        {"count": np.add, "is_block": np.maximum},
        lambda _, totals: (totals["is_block"] > 0) & (totals["count"] > 1),
    )
    repeated = shards.totals(
        partial(_extend_anchors, window, block, shards.short_key_mask),
        ["key", "check"],
        {"count": np.add, "first_doc": np.minimum},
        lambda partials, totals: (totals["first_doc"] < partials["first_doc"])
        | (partials["count"] > 1),
        known=anchors,
    )
    schema = f"{input_df.select('others').schema.toDDL()}, {_RESULT_SCHEMA}"
    deduplicated = shards.apply(
        partial(_remove_duplicate_spans, window), schema, known=repeated
    )
    return deduplicated.select("others.*", "text", "n_words", "n_removed", "repeats")


def _words(docs: pa.Table) -> Words:
    return Words.of(docs["text"].combine_chunks(), VERBATIM)


def _get_doc_ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _fingerprint_windows(
    hashes: np.ndarray, window: int, starts: np.ndarray
) -> Records:
    return {
        "key": ngram_hashes(hashes, window)[starts],
        "check": ngram_hashes(hashes, window, _CHECK_BASE)[starts] >> 31,
    }


def _emit_blocks_and_probes(
    block: int, key_mask: int, docs: pa.Table, _: Records
) -> Records:
    """Emit a record for every n-gram of ``block`` words, flagging those aligned to a block boundary."""
    words = _words(docs)
    starts = words.window_starts(block)
    positions = starts - words.bounds[words.texts()[starts]]
    return {
        "key": ngram_hashes(words.hashes(), block)[starts] & key_mask,
        "count": np.ones(len(starts), np.int64),
        "is_block": (positions % block == 0).astype(np.int64),
    }


def _extend_anchors(
    window: int, block: int, key_mask: int, docs: pa.Table, anchors: Records
) -> Records:
    """Emit a fingerprint record for every window that contains an anchor."""
    words = _words(docs)
    hashes = words.hashes()
    is_anchor = np.zeros(len(hashes), bool)
    is_anchor[
        KeySet(anchors["key"]).find(ngram_hashes(hashes, block) & key_mask)[0]
    ] = True
    anchor_prefix_sum = sizes_to_offsets(is_anchor)
    starts = words.window_starts(window)
    starts = starts[
        anchor_prefix_sum[starts + window - block + 1] > anchor_prefix_sum[starts]
    ]
    return {
        **_fingerprint_windows(hashes, window, starts),
        "count": np.ones(len(starts), np.int64),
        "first_doc": _get_doc_ids(docs)[words.texts()[starts]],
    }


def _remove_duplicate_spans(window: int, docs: pa.Table, repeated: Records) -> pa.Table:
    """Merge duplicate windows into maximal spans and remove them from the text."""
    words = _words(docs)
    word_to_text = words.texts()
    starts = words.window_starts(window)
    fingerprints = _fingerprint_windows(words.hashes(), window, starts)
    matches, key_indices = KeySet(repeated["key"]).find(fingerprints["key"])
    starts = starts[matches]
    source_ids = repeated["first_doc"][key_indices]
    is_duplicate = (
        repeated["check"][key_indices] == fingerprints["check"][matches]
    ) & (source_ids < _get_doc_ids(docs)[word_to_text[starts]])
    starts = starts[is_duplicate]
    source_ids = source_ids[is_duplicate]

    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > window) | (np.diff(word_to_text[starts]) > 0)
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    text_indices = word_to_text[span_starts]
    span_offsets = np.searchsorted(text_indices, np.arange(docs.num_rows + 1))
    spans = struct_array(
        start=span_starts - words.bounds[text_indices],
        end=span_ends - words.bounds[text_indices],
        source_doc_id=np.minimum.reduceat(source_ids, np.flatnonzero(is_span_start)),
    )
    return pa.table(
        {
            "others": docs["others"],
            "text": _remove_spans(
                docs["text"].combine_chunks().cast(pa.string()),
                words,
                text_indices,
                span_starts,
                span_ends,
            ),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(
                sizes_to_offsets(span_ends - span_starts)[span_offsets]
            ),
            "repeats": list_array(span_offsets, spans),
        }
    )


def _remove_spans(
    texts: pa.StringArray,
    words: Words,
    text_indices: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from the texts."""
    data, offsets = text_bytes(texts.fill_null(""))
    shift = offsets[text_indices] - words.text_starts[text_indices]
    byte_starts = words.starts[span_starts] + shift
    is_suffix = span_ends == words.bounds[text_indices + 1]
    byte_ends = np.where(
        is_suffix,
        offsets[text_indices + 1],
        words.starts[span_ends - is_suffix] + shift,
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    cumulative_removed = sizes_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(text_indices, np.arange(len(offsets)))
    ]
    cleaned_texts = from_bytes(data[keep_mask], offsets - cumulative_removed)
    return cleaned_texts.take(
        pa.array(np.arange(len(cleaned_texts)), mask=texts.is_null().to_numpy(False))
    )
