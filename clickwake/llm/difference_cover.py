"""Blockwise suffix sorting (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007).

Ranks are precomputed only for suffixes that start at positions in a difference cover. For any two suffixes, some shift
smaller than the period maps both into the cover. A tie on the first ``PERIOD`` bytes is therefore resolved by one rank
comparison, regardless of the common prefix length. This allows the suffix array to be built one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_COVER_MASK = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
# SHIFT[i, j] is the smallest shift that maps both residues i and j into the cover.
SHIFT = (_COVER_MASK[:, None] & _COVER_MASK).argmax(axis=2)


class SuffixSorter:
    """Sort the suffixes of a byte array using precomputed ranks of its difference cover sample."""

    def __init__(self, text: np.ndarray) -> None:
        self._length = len(text)
        padded = np.concatenate((text, np.zeros(PERIOD + 8, np.uint8)))
        self._words = np.ndarray(
            len(text) + PERIOD, ">u8", padded, strides=(1,)
        ).astype(np.uint64)
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the given start positions in lexicographic suffix order, in buckets of roughly ``bucket_size``.

        Suffixes with the same 8-byte prefix always share a bucket.
        """
        prefixes = self._words[suffixes]
        stride = max(1, bucket_size // 64)
        samples_per_bucket = bucket_size // stride
        splitters = np.unique(
            np.sort(prefixes[::stride])[samples_per_bucket::samples_per_bucket]
        )
        bucket_ids = np.searchsorted(splitters, prefixes, "right")
        for bucket_id in range(len(splitters) + 1):
            order, is_group_start = self._sort_by_period(
                suffixes[bucket_ids == bucket_id]
            )
            self._break_ties(order, is_group_start)
            yield order

    def _sort_by_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``PERIOD`` bytes and return the order with a mask marking the start of each tied group."""
        order = suffixes[np.argsort(self._words[suffixes])]
        prefixes = self._words[order]
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = prefixes[1:] != prefixes[:-1]
        key_bytes = (64 - len(order).bit_length()) // 8
        for depth in range(8, PERIOD, key_bytes):
            tied = _find_tied_positions(is_group_start)
            _refine_tied_groups(
                order,
                is_group_start,
                tied,
                self._words[order[tied] + depth] >> np.uint64(64 - 8 * key_bytes),
                8 * key_bytes,
            )
        return order, is_group_start

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus any multiple of the period is also in the cover.
        """
        sample = (np.arange(0, self._length, PERIOD)[:, None] + COVER).ravel()
        order, is_group_start = self._sort_by_period(sample[sample < self._length])
        # Ranks decrease past the end of the text, so a suffix sorts before longer suffixes that have it as a prefix.
        ranks = np.empty(self._length + 2 * PERIOD, np.int32)
        ranks[self._length :] = np.arange(2 * PERIOD)[::-1]
        tied, depth = np.arange(len(order)), PERIOD
        while tied.size:
            ranks[order[tied]] = (
                np.maximum.accumulate(tied * is_group_start[tied]) + 2 * PERIOD
            )
            tied = _find_tied_positions(is_group_start)
            _refine_tied_groups(
                order, is_group_start, tied, ranks[order[tied] + depth], 32
            )
            depth *= 2
        return ranks

    def _break_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Quicksort all tied groups at once, using sample ranks to compare each suffix with its group's pivot."""
        while (tied := _find_tied_positions(is_group_start)).size:
            suffixes = order[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
            shifts = SHIFT[suffixes & PERIOD - 1, pivots & PERIOD - 1]
            _refine_tied_groups(
                order,
                is_group_start,
                tied,
                np.sign(self._ranks[suffixes + shifts] - self._ranks[pivots + shifts])
                + 1,
                2,
            )


def _find_tied_positions(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups with more than one suffix."""
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    return np.flatnonzero(~is_singleton)


def _refine_tied_groups(
    order: np.ndarray,
    is_group_start: np.ndarray,
    tied: np.ndarray,
    keys: np.ndarray,
    key_bits: int,
) -> None:
    """Sort each tied group in place by a secondary key and split it where that key changes."""
    composite_keys = np.cumsum(is_group_start[tied], dtype=np.uint64) << np.uint64(
        key_bits
    ) | keys.astype(np.uint64, copy=False)
    permutation = np.argsort(composite_keys, kind="stable")
    order[tied] = order[tied[permutation]]
    composite_keys = composite_keys[permutation]
    is_group_start[tied[1:]] = composite_keys[1:] != composite_keys[:-1]
