"""Shingle sets and their parity sketches, computed on executors.

Each shingle flips sketch bits selected by its hash. Shingles common to two sets cancel out, so the
Hamming distance between their sketches is a lower bound on the size of their symmetric difference.

There are two sketch widths. The candidate join uses one 64-bit block per two or three shingles.
Each shingle is XORed into one block, and the distance is the number of differing blocks. Sets
within distance ``k`` match in at least one of any ``k + 1`` blocks. For bulk pairwise comparison,
each shingle flips a single bit, and the distance is a population count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links sets of ``shingle_words``-word shingles whose Jaccard index is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A too-short text forms one shingle."""
        words = (text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        shingles = hashes[:count]
        for offset in range(1, width):
            shingles = _mix_hashes(shingles) + hashes[offset : offset + count]
        shingles = np.sort(_mix_hashes(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the band, number of prunable signatures, and signatures for each size band.

        A band covers set sizes with the same bit length, and two sets are joined in the smaller
        set's band. A signature encodes a block's index and value. Linked sets still share a
        signature after pruning, provided both prune in the same order. Empty blocks also match
        between unrelated sets, so they are only used as padding to reach the required count.
        """
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
            required = self._max_difference(min(size, 1 << band)) + 1
            blocks = np.zeros(self._max_difference(1 << band) * 7 // 5 + 16, np.uint64)
            np.bitwise_xor.at(blocks, shingles % np.uint64(len(blocks)), shingles)
            used = np.flatnonzero(blocks)
            if len(used) < required:
                used = np.concatenate(
                    [used, np.flatnonzero(blocks == 0)[: required - len(used)]]
                )
            block_keys = (used << 6 | band).astype(np.uint64)
            yield band, len(used) - required, blocks[
                used
            ] + block_keys * _HASH_MULTIPLIER

    def may_link(self, difference, total_size):
        """Return whether this symmetric difference and combined set size meet the threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def links(
        self,
        sets: list[np.ndarray],
        groups: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        all_links: bool = False,
    ) -> Iterator[tuple[int, int]]:
        """Yield all links between the ``left`` and ``right`` sets, or only a spanning forest.

        Sets in the same group are already connected and are skipped. Exact shingle comparison
        only runs on pairs that pass the sketch Hamming distance filter.
        """
        groups = groups.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        sketch_words = int(sizes.mean()) * _BITS_PER_SHINGLE // 64 + 1
        sketches = np.array(
            [build_parity_sketch(shingles, sketch_words) for shingles in sets]
        )
        for i in left:
            candidates = right[groups[right] != groups[i]]
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[self.may_link(distances, sizes[candidates] + sizes[i])]:
                if groups[j] == groups[i]:
                    continue
                difference = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
                if self.may_link(difference, sizes[i] + sizes[j]):
                    yield i, j
                    if not all_links:
                        groups[groups == groups[j]] = groups[i]

    def _max_difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def build_parity_sketch(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Build a sketch of ``n_words`` 64-bit words by flipping one bit per shingle."""
    sketch = np.zeros(n_words, np.uint64)
    np.bitwise_xor.at(
        sketch, (shingles >> 6) % np.uint64(n_words), np.uint64(1) << (shingles & 63)
    )
    return sketch


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32
