"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Items and item-sized document windows are embedded with CGK random walks, which map edit distance to
Hamming distance. Repeated bit sampling generates candidate pairs, each of which is verified by exact
edit distance. Word comparisons ignore ASCII case and punctuation.

Windows slide one word at a time. A lossless prefilter skips those with too few benchmark bigrams to
match any item. Documents are searched within their existing partitions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    KeySet,
    sizes_to_offsets,
    distinct,
    list_array,
    concat_ranges,
    struct_array,
)
from trendlens.llm.corpus import broadcast, stored
from trendlens.llm.edit_distance import WalkHashes, find_closest_span
from trendlens.llm.packets import estimate_text_bytes
from trendlens.llm.words import (
    WITHOUT_PUNCTUATION,
    Words,
    code_point_offsets,
    map_texts,
    ngram_hashes,
)
from trendlens.operators.joins import look_up

_LEAKS_TYPE = "array<struct<distance: long, item_id: long, start: long, end: long>>"
# Items whose lengths differ by less than this factor share a window size.
_SIZE_RATIO = 1.3
_EMBEDDING_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LeakDetector:
    """Detect leaks: spans whose edit distance to an item is at most ``max_edit_share`` of its word count.

    Exact copies are always found; leaks at the threshold are found with probability ``recall``. Items
    longer than ``passage_words`` are split into equal passages, and a match on any passage counts. The
    benchmark is broadcast in blocks of about ``block_bytes`` of text, with one pass per block.
    Only the leaks are materialized between passes, never the documents.
    """

    max_edit_share: float = 0.2
    recall: float = 0.98
    passage_words: int = 96
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not (0 <= self.max_edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "The share of edits must be below one half, and the recall below 1"
            )

    def find(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Add ``leaks`` by searching each full ``text`` for the items (``item_id``, ``text``) in ``benchmark_df``.

        There is one entry per leaked item, closest first: its edit ``distance`` in words, its ``item_id``,
        and the ``start`` and exclusive ``end`` of the closest span, as zero-based character offsets.

        Documents and items that are null or contain no words never match. Duplicate items count
        once, and null item ids are preserved. An existing ``leaks`` column is replaced.
        """
        items_df = benchmark_df.select(
            F.col("item_id").cast("long"), F.col("text").cast("string")
        )
        n_blocks = max(1, math.ceil(estimate_text_bytes(items_df) / self.block_bytes))
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        *earlier_blocks, last_block = (
            items_df.where(block_id == block) for block in range(n_blocks)
        )
        if not earlier_blocks:
            return docs_df.withColumn("leaks", F.sort_array(self._leaks_of(last_block)))

        keyed_df = docs_df.drop("leaks").select(
            "text", _text_digest().alias("digest"), F.struct("*").alias("row")
        )
        keyed_df = look_up(
            keyed_df, self._leaks_by_digest(docs_df, earlier_blocks), ["digest"], "left"
        )
        leaks = F.sort_array(
            F.concat(F.coalesce("leaks", F.array()), self._leaks_of(last_block))
        )
        return keyed_df.select("row.*", leaks.alias("leaks")).withColumn(
            "leaks", _deduplicate_by_item(F.col("leaks"))
        )

    def keep_clean(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the rows of ``docs_df`` that have no leaks, unchanged."""
        annotated_df = self.find(
            docs_df.select("text", F.struct("*").alias("row")), benchmark_df
        )
        return annotated_df.where(F.size("leaks") == 0).select("row.*")

    def _leaks_by_digest(
        self, docs_df: DataFrame, blocks: list[DataFrame]
    ) -> DataFrame:
        """Return the ``digest`` and ``leaks`` of each distinct text that matches an item in ``blocks``."""
        leak_dfs = (
            docs_df.select(_text_digest(), F.explode(self._leaks_of(block))).toDF(
                "digest", "leak"
            )
            for block in blocks
        )
        leaks_df = reduce(DataFrame.union, (stored(df.distinct()) for df in leak_dfs))
        return stored(
            leaks_df.groupBy("digest").agg(F.collect_list("leak").alias("leaks"))
        )

    def _leaks_of(self, block: DataFrame) -> Column:
        broadcast_index = broadcast(
            block.sparkSession, _BenchmarkIndex(block.toArrow(), self)
        )

        def verified_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(broadcast_index.value.search, batches)

        return map_texts(verified_leaks, _LEAKS_TYPE)


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))


def _deduplicate_by_item(leaks: Column) -> Column:
    """Keep the first leak per item id, since texts that share an id may be in different blocks."""

    def is_first_occurrence(leak: Column, index: Column) -> Column:
        return ~F.exists(
            F.slice(leaks, 1, index),
            lambda previous: previous["item_id"].eqNullSafe(leak["item_id"]),
        )

    return F.filter(leaks, is_first_occurrence)


class _SizeClass:
    """LSH index for passages that share a window size. The window covers a prefix of each passage."""

    def __init__(
        self, passages: dict[int, np.ndarray], max_edits: np.ndarray, recall: float
    ):
        passage_ids = np.array(list(passages))
        sizes = np.array([len(words) for words in passages.values()])
        self.reach = int((sizes + max_edits).max())
        # Each edit destroys at most two of a passage's bigrams.
        self.least_pairs = int((sizes - 1 - 2 * max_edits).min())
        self._hashes = WalkHashes.for_recall(
            int(sizes.min()), int(sizes.max()), int(max_edits.max()), recall
        )
        windows = np.array(
            [words[: self._hashes.length] for words in passages.values()]
        )
        signature_batches = [
            self._hashes.signatures(windows[batch])
            for batch in self._batches(len(windows))
        ]
        keys = np.concatenate(signature_batches, axis=1).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._passages = passage_ids[order % len(passage_ids)].astype(np.int32)

    @cached_property
    def _key_set(self) -> KeySet:
        return KeySet(self._keys)

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the passage ids and window starts that share a signature, packed as ``passage_id << 32 | start``."""
        for batch in self._batches(len(starts)):
            windows = hashes.take(
                starts[batch, None] + np.arange(self._hashes.length), mode="clip"
            )
            keys = self._hashes.signatures(windows).ravel()
            matches, bucket_starts = self._key_set.find(keys)
            bucket_sizes = (
                np.searchsorted(self._keys, keys[matches], "right") - bucket_starts
            )
            passage_ids = self._passages[
                concat_ranges(bucket_starts, bucket_sizes)
            ].astype(np.int64)
            yield distinct(
                passage_ids << 32
                | np.repeat(starts[batch][matches % len(windows)], bucket_sizes)
            )

    def _batches(self, n_windows: int) -> Iterator[slice]:
        batch_size = max(1, _EMBEDDING_BATCH_SIZE // self._hashes.coins.size)
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )


class _BenchmarkIndex:
    """Search index for one block of benchmark items."""

    def __init__(self, items: pa.Table, settings: LeakDetector):
        words = Words.of(items["text"].combine_chunks(), WITHOUT_PUNCTUATION)
        hashes = words.hashes()
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._item_ids = encoded_ids.dictionary.to_pylist()
        self._passages = []
        self._item_of = []
        for item_index, start, end in zip(
            encoded_ids.indices.to_pylist(), words.bounds, words.bounds[1:]
        ):
            if n_passages := math.ceil((end - start) / settings.passage_words):
                self._passages += np.array_split(hashes[start:end], n_passages)
                self._item_of += [item_index] * n_passages
        self._sizes = np.array([len(passage) for passage in self._passages], np.int64)
        self._edits = (self._sizes * settings.max_edit_share + 1e-9).astype(np.int64)
        self._pairs = distinct(ngram_hashes(hashes, 2)[words.window_starts(2)])

        by_size_class = defaultdict(dict)
        for passage_id, passage in enumerate(self._passages):
            by_size_class[int(math.log(len(passage), _SIZE_RATIO))][
                passage_id
            ] = passage
        self._classes = [
            _SizeClass(passages, self._edits[list(passages)], settings.recall)
            for passages in by_size_class.values()
        ]

    @cached_property
    def _pair_set(self) -> KeySet:
        return KeySet(self._pairs)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks in each text."""
        words = Words.of(texts, WITHOUT_PUNCTUATION)
        hashes, best_matches = words.hashes(), {}
        for passage_id, text_index, start, end in self._regions(
            words, self._candidates(hashes)
        ):
            pattern = self._passages[passage_id].tolist()
            region = hashes[start:end].tolist()
            max_edits = self._edits[passage_id]
            if len(set(pattern).difference(region)) <= max_edits and (
                span := find_closest_span(pattern, region, max_edits)
            ):
                key, leak = (text_index, self._item_of[passage_id]), (
                    span[0],
                    start + span[1],
                    start + span[2],
                )
                best_matches[key] = min(leak, best_matches.get(key, leak))

        rows = np.array(
            [key + leak for key, leak in sorted(best_matches.items())], np.int64
        ).reshape(-1, 5)
        text_indexes, item_indexes, distances, word_starts, word_ends = (
            np.ascontiguousarray(rows.T)
        )
        raw_texts = texts.cast(pa.string()).fill_null("")
        start, end = code_point_offsets(
            raw_texts,
            text_indexes,
            words.byte_spans(text_indexes, word_starts, word_ends),
        )
        item_ids = pa.array(
            [self._item_ids[item_index] for item_index in item_indexes], pa.int64()
        )
        leaks = struct_array(distance=distances, item_id=item_ids, start=start, end=end)
        return list_array(
            np.searchsorted(text_indexes, np.arange(len(texts) + 1)), leaks
        )

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted LSH collisions of all windows that contain enough benchmark bigrams."""
        is_hit = np.zeros(len(hashes) + 2 * self._sizes.max(initial=0), bool)
        is_hit[self._pair_set.find(ngram_hashes(hashes, 2))[0]] = True
        cumulative_hits = sizes_to_offsets(is_hit)
        collisions = [np.empty(0, np.int64)]
        for size_class in self._classes:
            hit_counts = (
                cumulative_hits[size_class.reach - 1 :][: len(hashes)]
                - cumulative_hits[: len(hashes)]
            )
            collisions += size_class.collisions(
                hashes, np.flatnonzero(hit_counts >= size_class.least_pairs)
            )
        return distinct(np.concatenate(collisions))

    def _regions(
        self, words: Words, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Merge nearby collisions into ``(passage_id, text_index, start, end)`` regions to verify."""
        passage_ids = candidates >> 32
        starts = candidates & 0xFFFFFFFF
        text_indexes = np.searchsorted(words.bounds, starts, "right") - 1
        sizes = self._sizes[passage_ids]
        lows = np.maximum(starts - sizes // 2, words.bounds[text_indexes])
        highs = np.minimum(starts + sizes + sizes // 2, words.bounds[text_indexes + 1])
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (
            (np.diff(passage_ids) != 0)
            | (np.diff(text_indexes) != 0)
            | (lows[1:] > highs[:-1])
        )
        columns = (
            passage_ids[is_run_start],
            text_indexes[is_run_start],
            lows[is_run_start],
            highs[np.roll(is_run_start, -1)],
        )
        return zip(*(column.tolist() for column in columns))
