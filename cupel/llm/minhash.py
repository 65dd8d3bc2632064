"""Shingling, MinHash signatures and candidate pair verification within a bounded-size tile.

Candidates are pairs whose signatures match on an entire LSH band. They are then compared on successive
batches of additional, independent signature values. After each batch, a pair is pruned if the posterior
probability that its similarity meets the threshold is negligible. The remaining pairs are verified by
exact Jaccard similarity.

Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from cupel.llm.arrays import (
    Words,
    counts_to_offsets,
    hash_ngrams,
    mix64,
    concat_ranges,
    is_run_start,
)

# Band membership is stored as a bitmask in a signed 64-bit integer.
MAX_BANDS = 63


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate matching.

    Two documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.

    ``miss_probability`` bounds the false negative rate for pairs exactly at the threshold; the rate is lower for
    more similar pairs. This error budget is split evenly between banding and pruning. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    batch_size: int = 32
    batches: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.batch_size, self.batches) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Expected positive sizes and a percentage: {self}")
        if not 0 < self.miss_probability < 1 or self._bands_for(1) > MAX_BANDS:
            raise ValueError(
                f"{MAX_BANDS} bands cannot reach this miss probability at this threshold: {self}"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest band size that needs at most ``MAX_BANDS`` bands, which minimises false positive candidates."""
        return max(size for size in range(1, 7) if self._bands_for(size) <= MAX_BANDS)

    @cached_property
    def bands(self) -> int:
        return self._bands_for(self.band_size)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches out of n give P(similarity >= t) = P(Binomial(n + 1, t) <= m). A pair with
        similarity t has m or fewer matches with at most 1 / (1 - t) times that probability, so the tolerance is
        scaled to compensate.
        """
        t = self.percent / 100
        tolerance = self.miss_probability / 2 / self.batches * (1 - t)
        min_matches = []
        for n in range(
            self.batch_size, self.batch_size * self.batches + 1, self.batch_size
        ):
            posterior = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(probability <= tolerance for probability in posterior)
            )
        return min_matches

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
        words = Words.of(texts, fold_case=True)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                text_shingles = np.sort(
                    ngram_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(text_shingles[is_run_start(text_shingles)])
            else:
                shingle_sets.append(
                    hash_ngrams(word_hashes[start:end], max(end - start, 1))
                )
        return np.concatenate(shingle_sets), counts_to_offsets(
            [len(text_shingles) for text_shingles in shingle_sets]
        )

    def band_keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one bucket key per set and band, salted so that bands do not share keys. Sets must be non-empty."""
        signatures = _compute_signatures(
            shingles, bounds, 0, self.bands * self.band_size
        ).astype(np.uint64)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_size):
            keys = mix64(keys) + signatures[:, row :: self.band_size]
        return mix64(keys).view(np.int64)

    def sketches(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the signature values used to prune candidates. Truncating them to 16 bits can only add matches."""
        first_perm = self.bands * self.band_size
        return _compute_signatures(
            shingles, bounds, first_perm, self.batch_size * self.batches
        ).astype("<u2")

    def _bands_for(self, band_size: int) -> int:
        if self.percent == 100:
            return 1
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-((self.percent / 100) ** band_size))
        )


class Tile:
    """A set of documents compared with each other in a single task."""

    def __init__(
        self,
        similarity: MinHashConfig,
        shingles: np.ndarray,
        bounds: np.ndarray,
        sketches: np.ndarray,
    ):
        self.similarity = similarity
        self.bounds = bounds
        self.sizes = np.diff(bounds)
        self.sketches = sketches.reshape(
            len(self.sizes), similarity.batches, similarity.batch_size
        )
        unique_shingles, self.shingles = np.unique(shingles, return_inverse=True)
        self._marked = np.zeros(len(unique_shingles), bool)

    def plausible(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that pass every batch of the sketch comparison with document ``doc_idx``."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.similarity.least_matches):
            matches += (
                self.sketches[candidates, batch] == self.sketches[doc_idx, batch]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def linked(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that pass pruning and the exact Jaccard check against document ``doc_idx``."""
        if not len(candidates) or not len(
            candidates := self.plausible(doc_idx, candidates)
        ):
            return candidates
        doc_shingles = self.shingles[self.bounds[doc_idx] : self.bounds[doc_idx + 1]]
        sizes = self.sizes[candidates]
        self._marked[doc_shingles] = True
        is_shared = self._marked[
            self.shingles[concat_ranges(self.bounds[candidates], sizes)]
        ]
        self._marked[doc_shingles] = False
        intersection = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection
            >= self.similarity.percent * (sizes + len(doc_shingles) - intersection)
        ]


def _compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, first_perm: int, num_perms: int
) -> np.ndarray:
    """Compute each set's MinHash values for the permutations starting at ``first_perm`` (``a * x + b``, odd ``a``)."""
    seeds = mix64(
        mix64(np.arange(first_perm + 1, first_perm + num_perms + 1, dtype=np.uint64))
    )
    multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    offsets = seeds.astype(np.uint32)
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((num_perms, len(bounds) - 1), np.uint32)
    for multiplier, offset, row in zip(multipliers, offsets, signatures):
        np.multiply(values, multiplier, out=permuted)
        permuted += offset
        np.minimum.reduceat(permuted, bounds[:-1], out=row)
    return np.ascontiguousarray(signatures.T)
