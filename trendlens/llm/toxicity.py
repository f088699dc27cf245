"""Score sentence-level toxicity from document-level labels using multiple-instance learning.

A logistic model predicts the probability that each sentence is toxic. A document is toxic if any sentence
is, so sentence probabilities are pooled with noisy-OR and the weights are fitted to the document labels.

Sentences end at newlines and at ``.``, ``!`` or ``?`` followed by whitespace. Features are words, ignoring
ASCII case and punctuation, and fixed-length word prefixes, which cover inflected forms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    KeySet,
    hashes_to_keys,
    sizes_to_offsets,
    distinct,
    factorize,
    reduce_by_key,
    list_array,
    mix64,
    offsets_to_parent_indices,
    struct_array,
)
from trendlens.llm.corpus import lot, stored
from trendlens.llm.packets import PACKET_SCHEMA, Groups, estimate_text_bytes, unpack
from trendlens.llm.words import (
    CHUNK_BYTES,
    WITHOUT_PUNCTUATION,
    Words,
    chunk_slices,
    code_point_offsets,
    map_texts,
    text_bytes,
)

_SENTENCE_DELIMITER_TABLE = bytes(byte in b".!?\n" for byte in range(256))
_STEM_BYTES = 5
_COUNT_COLUMNS = ["toxic", "clean", "toxic_docs"]
# Keep a feature only if it is significantly associated with toxic text (G-test, p < 0.00001)
# and at least _MIN_LIFT times as frequent in toxic text as in clean text.
_MIN_G_STATISTIC = 19.5
_MIN_LIFT = 2.0
# Log odds of a sentence with no features, set low enough that length alone never makes a text toxic.
_BIAS = -14.0
_TRAINING_STEPS = 500
# Broadcast up to this many labels (about 50 MB). Larger label sets require shuffling the texts.
_MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model, stored as feature keys in ascending order and their log-odds weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_features: int = 1 << 16,
        sample_size: int = 4_000_000,
        penalty: float = 0.05,
        dropout: float = 0.8,
    ) -> "ToxicityModel":
        """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` label; any value above 0 means toxic.

        The top ``max_features`` features by G statistic are selected from all labelled documents.
        Their weights are fitted with an L1 ``penalty`` on a deterministic sample, capped at roughly
        ``sample_size`` documents and feature occurrences combined. Each training step masks a ``dropout``
        fraction of the features in toxic documents. Without dropout, a single toxic word would be
        enough to explain a label and the others would never be learned.

        Null IDs and labels are ignored. An ID with conflicting labels is treated as toxic. No features
        are selected unless both classes are present.
        """
        doc_labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
        doc_labels = doc_labels.agg(
            (F.max(F.col("toxic").cast("double")) > 0).alias("is_toxic")
        )
        if labels.count() <= _MAX_BROADCAST_LABELS:
            doc_labels = F.broadcast(doc_labels)
        labelled = stored(
            docs.select("doc_id", F.col("text").cast("string")).join(
                doc_labels, "doc_id"
            )
        )
        features = _select_features(labelled, max_features)

        def sentence_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(partial(_build_feature_bags, KeySet(features)), batches)

        bag = map_texts(
            sentence_features,
            "n_sentences long, sentences array<long>, features array<long>",
        )
        bags = labelled.select(
            "is_toxic", lot("doc_id", "text").alias("lot"), bag.alias("bag")
        )
        bags = stored(bags).select("is_toxic", "lot", "bag.*")
        total_size = bags.agg(F.sum(F.size("features") + 1)).first()[0] or 1
        sample = (
            bags.where(F.col("lot") < sample_size / total_size).toArrow().sort_by("lot")
        )
        return cls(features, _fit_noisy_or(sample, len(features), penalty, dropout))

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Score each ``text`` in full, adding its ``toxicity``, an ``is_toxic`` flag and its ``offending`` sentences.

        Offending sentences are those that individually reach ``threshold`` or, if a toxic document has none,
        its highest-scoring ones. Each has a ``score`` and zero-based ``start`` and exclusive ``end`` character
        offsets. Null texts and texts with no words score 0. Existing columns with these names are
        overwritten, and all others pass through.
        """

        def noisy_or_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                partial(self._score_texts, KeySet(self.features), threshold), batches
            )

        result = map_texts(
            noisy_or_scores,
            "toxicity double, offending array<struct<start: long, end: long, score: double>>",
        )
        scored = docs.withColumns(
            {name: result[name] for name in ("toxicity", "offending")}
        )
        return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)

    def keep_clean(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")), threshold)
        return scored.where(~F.col("is_toxic")).select("row.*")

    def _score_texts(
        self, known: KeySet, threshold: float, texts: pa.Array
    ) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_indices, features = sentences.occurrences(known)
        logits = _BIAS + np.bincount(
            sentence_indices, self.weights[features], len(sentences.texts)
        )
        hazards = np.logaddexp(0, logits)
        scores = -np.expm1(-hazards)
        toxicity = np.abs(np.expm1(-np.bincount(sentences.texts, hazards, len(texts))))

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.texts, scores)
        cutoffs = np.where(
            toxicity >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        offending = np.flatnonzero(scores >= cutoffs[sentences.texts])
        spans = struct_array(**sentences.spans(offending), score=scores[offending])
        offsets = np.searchsorted(sentences.texts[offending], np.arange(len(texts) + 1))
        return struct_array(toxicity=toxicity, offending=list_array(offsets, spans))


def _hash_features(words: Words) -> list[np.ndarray]:
    return [
        hashes_to_keys(words.hashes()),
        hashes_to_keys(mix64(words.hashes(_STEM_BYTES))),
    ]


class _Sentences:
    """Sentence segmentation of a batch of texts. ``self.texts[i]`` is the text index of sentence ``i``."""

    def __init__(self, texts: pa.Array):
        self._originals = texts.cast(pa.string()).fill_null("")
        self._words = words = Words.of(texts, WITHOUT_PUNCTUATION)
        data, text_offsets = text_bytes(self._originals)
        delimiters = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_SENTENCE_DELIMITER_TABLE), bool)
        )
        delimiters = delimiters[
            (data[delimiters] == ord("\n"))
            | (data.take(delimiters + 1, mode="clip") <= ord(" "))
        ]
        # Shift the offsets because the Words buffer has a leading space before each text.
        sentence_starts = np.searchsorted(
            words.starts,
            delimiters + np.searchsorted(text_offsets, delimiters, "right"),
        )
        self._bounds = distinct(np.concatenate([words.bounds, sentence_starts]))
        self.texts = words.texts()[self._bounds[:-1]]

    def occurrences(self, known: KeySet) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) index pairs for ``known`` features, ordered by sentence."""
        word_to_sentence = offsets_to_parent_indices(self._bounds)
        matches = (known.find(keys) for keys in _hash_features(self._words))
        pairs = distinct(
            np.concatenate(
                [
                    word_to_sentence[words] << 32 | features
                    for words, features in matches
                ]
            )
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def spans(self, sentence_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return the character span of each given sentence, from its first word to its last."""
        text_indices = self.texts[sentence_indices]
        byte_spans = self._words.byte_spans(
            text_indices,
            self._bounds[sentence_indices],
            self._bounds[sentence_indices + 1],
        )
        return dict(
            zip(
                ("start", "end"),
                code_point_offsets(self._originals, text_indices, byte_spans),
            )
        )


def _select_features(labelled: DataFrame, max_features: int) -> np.ndarray:
    """Select features that are significantly more frequent in toxic text than in clean text."""
    toxic_bytes, clean_bytes = (
        estimate_text_bytes(labelled.where(F.col("is_toxic") == label))
        for label in (True, False)
    )
    if not toxic_bytes or not clean_bytes:
        return np.empty(0, np.int64)
    groups = Groups.for_text(labelled, toxic_bytes + clean_bytes, CHUNK_BYTES)
    counts = labelled.mapInArrow(partial(_count_features, groups), PACKET_SCHEMA)
    score_features = partial(
        _compute_g_statistics, toxic_bytes / (toxic_bytes + clean_bytes)
    )
    significant_features = groups.apply(
        counts, score_features, "key long, evidence double"
    )
    top_features = (
        significant_features.orderBy(F.desc("evidence"), "key")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(top_features["key"].to_numpy())


def _count_features(
    groups: Groups, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each feature's occurrences in toxic and clean text, and the toxic documents that contain it."""
    for docs in (
        batch[part] for batch in batches for part in chunk_slices(batch["text"])
    ):
        words = Words.of(docs["text"], WITHOUT_PUNCTUATION)
        keys = np.concatenate(_hash_features(words))
        text_indices = np.tile(words.texts(), 2)
        first_indices, features = factorize(keys)
        is_toxic = docs["is_toxic"].to_numpy(False)[text_indices]
        toxic_doc_features = (
            distinct(features[is_toxic] << 32 | text_indices[is_toxic]) >> 32
        )
        occurrences = features[is_toxic], features[~is_toxic], toxic_doc_features
        counts = {
            name: np.bincount(codes, minlength=len(first_indices))
            for name, codes in zip(_COUNT_COLUMNS, occurrences)
        }
        yield from groups.pack(
            {"key": keys[first_indices], **counts}, groups.of_keys(keys[first_indices])
        ).to_batches()


def _compute_g_statistics(toxic_share: float, packets: pa.Table) -> pa.Table:
    """Return G statistics for features in multiple toxic documents that meet the lift and significance thresholds."""
    counts, _ = reduce_by_key(
        unpack(packets, ["key", *_COUNT_COLUMNS]), dict.fromkeys(_COUNT_COLUMNS, np.add)
    )
    priors = np.array([[toxic_share], [1 - toxic_share]])
    observed = np.array([counts["toxic"], counts["clean"]])
    is_candidate = (counts["toxic_docs"] > 1) & (
        observed[0] / priors[0] >= _MIN_LIFT * observed[1] / priors[1]
    )
    observed = observed[:, is_candidate]
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / (priors * observed.sum(axis=0)))
    ).sum(axis=0)
    return pa.table({"key": counts["key"][is_candidate], "evidence": g_stats}).filter(
        g_stats >= _MIN_G_STATISTIC
    )


def _build_feature_bags(known: KeySet, texts: pa.Array) -> pa.Array:
    """Encode each text as its sentence count, its ``known`` features and their sentence indices."""
    sentences = _Sentences(texts)
    sentence_indices, features = sentences.occurrences(known)
    sentence_offsets = np.searchsorted(sentences.texts, np.arange(len(texts) + 1))
    bag_offsets = np.searchsorted(sentence_indices, sentence_offsets)
    return struct_array(
        n_sentences=np.diff(sentence_offsets),
        sentences=list_array(
            bag_offsets,
            sentence_indices - sentence_offsets[offsets_to_parent_indices(bag_offsets)],
        ),
        features=list_array(bag_offsets, features),
    )


def _fit_noisy_or(
    bags: pa.Table, n_features: int, penalty: float, dropout: float
) -> np.ndarray:
    """Fit non-negative weights by penalized maximum likelihood, using projected Adam.

    A sentence's *hazard* is ``-log(P(clean))``, so a document's hazard is the sum over its sentences.
    """
    is_toxic = bags["is_toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    feature_lists = bags["features"].combine_chunks()
    (
        features,
        bag_indices,
    ) = feature_lists.flatten().to_numpy(), offsets_to_parent_indices(
        sizes_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    first_indices, sentence_indices = factorize(
        bag_indices << 32 | bags["sentences"].combine_chunks().flatten().to_numpy()
    )
    dropout_probs, bag_indices = (
        dropout * is_toxic[bag_indices],
        bag_indices[first_indices],
    )
    bias_only_hazards = (
        n_sentences - np.bincount(bag_indices, minlength=len(is_toxic))
    ) * np.logaddexp(0, _BIAS)

    def compute_gradient(weights: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
        hazards = np.logaddexp(
            0,
            _BIAS
            + np.bincount(
                sentence_indices, weights[features] * keep_mask, len(bag_indices)
            ),
        )
        bag_hazards = (
            np.bincount(bag_indices, hazards, len(is_toxic)) + bias_only_hazards
        )
        hazard_grad = np.where(
            is_toxic, -1 / np.expm1(np.clip(bag_hazards, 1e-12, 500)), 1.0
        )
        logit_grad = hazard_grad[bag_indices] * -np.expm1(-hazards)
        return (
            np.bincount(features, logit_grad[sentence_indices] * keep_mask, n_features)
            + penalty
        )

    (weights, first_moment, second_moment), rng = np.zeros(
        (3, n_features)
    ), np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(weights, rng.random(len(features)) >= dropout_probs)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        update = (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
        weights = np.maximum(weights - update, 0)
    return weights
