"""Word-level edit distance: locality-sensitive hashing (LSH) and exact computation.

The hash follows Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing
Edit Distance in the Low Distance Regime" (2016), and Zhang and Zhang, "EmbedJoin" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trendlens.llm.arrays import GOLDEN_RATIO, hashes_to_keys, mix64

_SAMPLED_STEPS = 3
_SAMPLINGS_PER_WALK = 4
_TRIALS = 1000


@dataclass(frozen=True)
class WalkHashes:
    """Bit-sampling LSH over CGK embeddings, for windows of ``length`` words.

    At each step, a random walk emits the current word, then uses a pseudorandom bit determined by the step
    and the word to decide whether to advance. Walks over similar texts diverge at an edit and soon
    realign, so a small edit distance maps to a small Hamming distance. Each signature samples a few steps.
    """

    length: int
    coins: np.ndarray  # One odd hash multiplier per walk and step.
    samples: np.ndarray  # Sampled step indexes per walk and sampling.

    @classmethod
    def random(
        cls, length: int, walks: int, random: np.random.Generator
    ) -> "WalkHashes":
        """Generate random hash functions whose signatures sample one step from each third of a walk."""
        n_steps = max(1, 7 * length // 4)
        stratified_samples = np.arange(_SAMPLED_STEPS) + random.random(
            (walks, _SAMPLINGS_PER_WALK, _SAMPLED_STEPS)
        )
        multipliers = random.integers(
            2**64, size=(walks, n_steps), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            length,
            multipliers,
            (stratified_samples * n_steps / _SAMPLED_STEPS).astype(np.int64),
        )

    @classmethod
    def for_recall(
        cls, length: int, item_length: int, n_edits: int, recall: float
    ) -> "WalkHashes":
        """Calibrate the number of walks to reach ``recall`` on items with ``n_edits`` random edits.

        Recall is estimated on simulated items. It is higher for items with fewer edits,
        and exact copies always match.
        """
        rng = np.random.default_rng([length, item_length, n_edits])
        items = rng.integers(1, 2**64, size=(_TRIALS, 2 * item_length), dtype=np.uint64)
        edited = np.array(
            [
                _apply_random_edits(item, item_length, n_edits, rng)[:length]
                for item in items
            ],
            np.uint64,
        )
        walks = 1
        while True:
            hasher = cls.random(length, walks, rng)
            if (hasher.signatures(items[:, :length]) == hasher.signatures(edited)).any(
                axis=0
            ).mean() >= recall:
                return hasher
            walks += 1 + walks // 4

    @property
    def repetitions(self) -> int:
        """The number of signatures per window."""
        return len(self.coins) * _SAMPLINGS_PER_WALK

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted word hashes by step, walk and window, zero-padded past the end of a window."""
        words = np.pad(windows, ((0, 0), (0, self.length))).ravel()
        positions = np.tile(
            np.arange(len(windows)) * 2 * self.length, (len(self.coins), 1)
        )
        embeddings = np.empty((self.coins.shape[1], *positions.shape), np.uint64)
        for step, multipliers in enumerate(self.coins.T):
            words.take(positions, out=embeddings[step], mode="clip")
            positions += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0
        return embeddings

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Compute an LSH key per repetition and window, given one row of word hashes per window."""
        embeddings = self.embed(windows)
        walk_indexes = np.repeat(np.arange(len(self.coins)), _SAMPLINGS_PER_WALK)
        keys = mix64(np.arange(1, self.repetitions + 1, dtype=np.uint64))[:, None]
        for steps in self.samples.reshape(-1, _SAMPLED_STEPS).T:
            keys = (keys + embeddings[steps, walk_indexes]) * GOLDEN_RATIO
        return hashes_to_keys(keys)


def _apply_random_edits(
    words: np.ndarray, length: int, n_edits: int, random: np.random.Generator
) -> list[int]:
    """Copy ``words`` with random substitutions, insertions and deletions in the first ``length`` positions."""
    edited = words.tolist()
    for position in sorted(random.choice(length, n_edits, replace=False), reverse=True):
        edit_type = random.integers(3)
        edited[position : position + (edit_type != 1)] = (
            [] if edit_type == 2 else [int(random.integers(1, 2**63))]
        )
    return edited


def find_closest_span(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the distance, start and end of the first best match in ``text``, or None if it exceeds ``max_edits``."""
    distances = _myers_distances(pattern, text, may_skip_start=True)
    distance = min(distances, default=len(pattern))
    if distance > max_edits:
        return None
    end = distances.index(distance) + 1
    reverse_distances = _myers_distances(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1], False
    )
    return distance, end - 1 - reverse_distances.index(distance), end


def _myers_distances(
    pattern: Sequence[int], text: Sequence[int], may_skip_start: bool
) -> list[int]:
    """Compute the edit distance to ``pattern`` at each end position, using Myers's bit-vector algorithm (1999)."""
    match_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    distances = []
    for word in text:
        matches = match_masks.get(word, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1 | (not may_skip_start)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        distances.append(distance)
    return distances
