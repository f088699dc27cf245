"""Interpolated modified Kneser-Ney n-gram model, trained in Spark and memory-mapped by workers for scoring.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended
per text. Null text is treated as empty. No pruning or sampling is applied.

Each order is aggregated by a hash of the full n-gram and emits partial counts for the next lower order.
This avoids skew: the occurrences of a frequent n-gram or context are never shuffled to a single task.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    Records,
    hashes_to_keys,
    sizes_to_offsets,
    reduce_by_key,
    hash_rows,
    concat_ranges,
    struct_array,
)
from trendlens.llm.hash_arrays import (
    KEY_RANGE_SCHEMA,
    MappedTables,
    encode_range,
    make_local_folder_resolver,
    write_ranges,
)
from trendlens.llm.packets import PACKET_SCHEMA, Groups, estimate_text_bytes, unpack
from trendlens.llm.words import CHUNK_BYTES, LOWER_CASE, Words, chunks, map_texts
from trendlens.sources.files import create_text, read_text

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, unigram_score double, score double"
)
_END_KEY = 1
_START_ID, _FIRST_WORD_ID = 1, 2  # Id 0 is reserved for out-of-vocabulary words.
# Stored per n-gram: its own count and, for the longer n-grams that have it as their context,
# their total count and how many of them have a count of 1, 2 and 3+.
_COUNT_COLUMNS = ["count", "total", "once", "twice", "more"]
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or repetitive to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model of the given ``order``, stored in a ``folder`` that all executors can read."""

    folder: str
    order: int
    version: str

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        group_bytes: int = CHUNK_BYTES,
    ) -> "LanguageModel":
        """Train on every ``text`` in ``docs``, including duplicate rows, and write the model to a new folder.

        Each aggregation group covers ``group_bytes`` of text. With empty input, the vocabulary is
        empty and the model assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        model = cls(folder, order, uuid.uuid4().hex)
        spark = docs.sparkSession
        texts = docs.select(F.col("text").cast("string"))
        groups = Groups.for_text(texts, estimate_text_bytes(texts), group_bytes)
        word_counts = texts.mapInArrow(partial(_count_words, groups), PACKET_SCHEMA)
        write_ranges(
            groups.apply(
                word_counts, partial(_build_vocabulary_range, groups), KEY_RANGE_SCHEMA
            ),
            model._part("words"),
        )

        vocabulary = make_local_folder_resolver(spark, model._part("words"))
        packets = texts.mapInArrow(
            partial(_count_highest_order_ngrams, vocabulary, order, groups),
            PACKET_SCHEMA,
        )
        tables = []
        for length in range(order, 0, -1):
            level = _NgramLevel(length, length == order, groups)
            tables.append(
                groups.apply(
                    packets, partial(_build_ngram_range, level), KEY_RANGE_SCHEMA
                )
            )
            packets = groups.apply(
                packets, partial(_count_lower_order_ngrams, level), PACKET_SCHEMA
            )
        write_ranges(reduce(DataFrame.union, tables), model._part("ngrams"))
        create_text(
            spark,
            f"{folder}/model.json",
            json.dumps({"order": order, "version": model.version}),
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a previously trained model from ``folder``."""
        return cls(folder, **json.loads(read_text(spark, f"{folder}/model.json")))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the full ``text``, and ``perplexity`` to each row.

        Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens), the model's ``train_tokens`` and a
        baseline ``unigram_score`` with add-0.5 smoothing. Existing columns with these names are
        overwritten, and all others pass through. No shuffle is required.
        """
        folder_resolvers = [
            make_local_folder_resolver(docs.sparkSession, self._part(name))
            for name in ("words", "ngrams")
        ]
        order = self.order

        def kneser_ney_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _Scorer(
                    *(MappedTables(resolve()) for resolve in folder_resolvers), order
                ).score,
                batches,
            )

        scores = map_texts(kneser_ney_scores, _SCORES_SCHEMA)
        scored = docs.withColumns(
            {name: scores[name] for name in _SCORES_SCHEMA.split()[::2]}
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _part(self, name: str) -> str:
        return f"{self.folder}/{name}-{self.version}"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token keys and the token count of each text."""
    words = Words.of(texts, LOWER_CASE)
    return (
        np.insert(hashes_to_keys(words.hashes()), words.bounds[1:], _END_KEY),
        np.diff(words.bounds) + 1,
    )


def _pad_with_start_tokens(
    ids: np.ndarray, sizes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text; return the padded ids and the non-padding positions."""
    padded = np.full(len(ids) + len(sizes) * (order - 1), _START_ID)
    positions = concat_ranges(
        sizes_to_offsets(sizes + order - 1)[:-1] + order - 1, sizes
    )
    padded[positions] = ids
    return padded, positions


def _count_words(
    groups: Groups, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in chunks(batch["text"] for batch in batches):
        keys, counts = np.unique(_tokenize(texts)[0], return_counts=True)
        yield from groups.pack(
            {"key": keys, "count": counts}, groups.of_keys(keys)
        ).to_batches()


def _build_vocabulary_range(groups: Groups, packets: pa.Table) -> pa.Table:
    """Assign word ids, giving frequent words smaller ids so that n-gram packets compress better."""
    words, _ = reduce_by_key(unpack(packets, ["key", "count"]), {"count": np.add})
    counts = words["count"]
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    values = {
        "id": _FIRST_WORD_ID + ranks * groups.count + packets["target"][0].as_py(),
        "count": counts,
    }
    return encode_range(
        "words",
        groups.count,
        words["key"],
        values,
        np.array([counts.sum(), len(counts)]),
    )


@dataclass(frozen=True)
class _NgramLevel:
    """Aggregates, packs and unpacks the n-grams of one order as records of word ids and counts."""

    length: int
    is_longest: bool
    groups: Groups

    @property
    def words(self) -> list[str]:
        return [f"word{index}" for index in range(self.length)]

    @property
    def counts(self) -> list[str]:
        return _COUNT_COLUMNS[:1] if self.is_longest else _COUNT_COLUMNS

    def summed(self, ngrams: Records) -> Records:
        key = hash_rows([ngrams[name] for name in self.words])
        return reduce_by_key(
            {"key": key, **ngrams}, dict.fromkeys(self.counts, np.add)
        )[0]

    def send(self, ngrams: Records) -> pa.Table:
        ngrams = self.summed(ngrams)
        targets = self.groups.of_keys(ngrams.pop("key"))
        return self.groups.pack(ngrams, targets)

    def receive(self, packets: pa.Table) -> Records:
        return self.summed(unpack(packets, self.words + self.counts))


def _count_highest_order_ngrams(
    vocabulary: Callable[[], str],
    order: int,
    groups: Groups,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    word_tables = MappedTables(vocabulary())
    level = _NgramLevel(order, True, groups)
    for texts in chunks(batch["text"] for batch in batches):
        keys, sizes = _tokenize(texts)
        ids, positions = _pad_with_start_tokens(
            word_tables.look_up("words", keys, ["id"])["id"], sizes, order
        )
        ngrams = {
            name: ids[positions + index + 1 - order]
            for index, name in enumerate(level.words)
        }
        yield from level.send(
            {**ngrams, "count": np.ones(len(positions), np.int64)}
        ).to_batches()


def _count_lower_order_ngrams(level: _NgramLevel, packets: pa.Table) -> pa.Table:
    """For each observed n-gram, emit a continuation count of 1 for its suffix and statistics for its context."""
    ngrams = level.receive(packets)
    is_observed = ngrams["count"] > 0
    counts = ngrams["count"][is_observed]
    words = [ngrams[name][is_observed] for name in level.words]
    zeros = np.zeros_like(counts)
    suffixes = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    contexts = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    lower_level = _NgramLevel(level.length - 1, False, level.groups)
    return lower_level.send(
        dict(
            zip(
                lower_level.words + _COUNT_COLUMNS,
                map(np.concatenate, zip(suffixes, contexts)),
            )
        )
    )


def _build_ngram_range(level: _NgramLevel, packets: pa.Table) -> pa.Table:
    """Encode one key range of n-grams, summarised by the total count and counts-of-counts for 1, 2, 3, 4 and 5+."""
    ngrams = level.receive(packets)
    summary = np.bincount(np.minimum(ngrams["count"], 5), minlength=6)
    summary[0] = ngrams["count"].sum()
    values = {name: ngrams[name] for name in level.counts}
    return encode_range(
        str(level.length), level.groups.count, ngrams["key"], values, summary
    )


def _estimate_discounts(summary: np.ndarray) -> np.ndarray:
    """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    counts = np.arange(1, 4)
    count_freqs = summary[1:5].astype(float)
    if count_freqs.all():
        estimates = (
            counts
            - (counts + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:3]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class _Scorer:
    """Scores texts within a task using the memory-mapped model tables."""

    def __init__(
        self, word_tables: MappedTables, ngram_tables: MappedTables, order: int
    ):
        self._words = word_tables
        self._ngrams = ngram_tables
        self._order = order
        self._n_tokens, self._n_types = word_tables.summary("words", 2)
        self._summaries = {
            length: ngram_tables.summary(str(length), 6)
            for length in range(1, order + 1)
        }

    def score(self, texts: pa.Array) -> pa.Array:
        keys, sizes = _tokenize(texts)
        words = self._words.look_up("words", keys, ["id", "count"])
        unigram_probabilities = (words["count"] + 0.5) / (
            self._n_tokens + 0.5 * (self._n_types + 1)
        )
        starts = sizes_to_offsets(sizes)[:-1]
        return struct_array(
            n_tokens=sizes,
            n_known=np.add.reduceat(np.sign(words["count"]), starts),
            train_tokens=np.full(len(sizes), self._n_tokens),
            unigram_score=np.add.reduceat(np.log10(unigram_probabilities), starts),
            score=np.add.reduceat(
                np.log10(self._probabilities(words["id"], sizes)), starts
            ),
        )

    def _probabilities(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return token probabilities, interpolated from the lowest order to the highest.

        The base distribution is uniform over the vocabulary plus the unknown token.
        """
        ids, positions = _pad_with_start_tokens(ids, sizes, self._order)
        probabilities = np.full(len(positions), 1 / (self._n_types + 1))
        total, n1, n2, *n3_plus = self._summaries[1]
        n3_plus = sum(n3_plus)
        for length, summary in self._summaries.items():
            keys = hash_rows([np.roll(ids, shift) for shift in reversed(range(length))])
            ngrams = self._ngrams.look_up(
                str(length),
                keys,
                _COUNT_COLUMNS[: 1 if length == self._order else None],
            )
            counts = ngrams["count"][positions]
            discounts = _estimate_discounts(summary)
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            smoothed_counts = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            probabilities = np.where(
                total > 0, smoothed_counts / np.maximum(total, 1), probabilities
            )
            if length < self._order:
                total, n1, n2, n3_plus = (
                    ngrams[name][positions - 1] for name in _COUNT_COLUMNS[1:]
                )
        return probabilities
