"""Executor-side indexes for matching an Arrow batch of clicks against many searches.

Spark has no multi-pattern substring match, and one ``contains`` per term scales linearly with the number
of terms. An Aho-Corasick automaton finds all terms in one pass over a field. Sets of searches are stored
as bitsets, so per-field results are combined with a bitwise AND.
"""

import sys
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TermIndex:
    """Substring index that matches the values of one field against each search's terms."""

    def __init__(self, term_lists: Sequence[Sequence[str]]) -> None:
        term_to_id = {
            term: term_id
            for term_id, term in enumerate(set(chain.from_iterable(term_lists)))
        }
        self._unconstrained = np.packbits(
            np.array([not terms for terms in term_lists], bool)
        )
        self._owners = np.zeros((len(term_to_id), len(self._unconstrained)), np.uint8)
        for search_idx, terms in enumerate(term_lists):
            self._owners[[term_to_id[term] for term in terms], search_idx // 8] |= (
                0x80 >> search_idx % 8
            )
        self._lengths = np.array([len(term.encode()) for term in term_to_id])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, term_id in term_to_id.items():
            # Latin-1 maps each byte to one character, so matching is bytewise like Spark's and tolerates invalid UTF-8.
            self._automaton.add_word(term.encode().decode("latin-1"), term_id)
        self._automaton.make_automaton()

    def satisfied(self, column: pa.Array) -> np.ndarray:
        """Return a bitset of matching searches for each value."""
        texts, codes = _dictionary_encode(column)
        bitsets = np.tile(self._unconstrained, (len(texts), 1))
        if len(self._lengths):
            matches = self._automaton.iter(b"".join(texts).decode("latin-1"))
            match_ends, term_ids = (
                np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            )
            offsets = np.cumsum([0, *map(len, texts)])
            text_ids = np.searchsorted(offsets, match_ends, side="right") - 1
            within_text = match_ends - self._lengths[term_ids] + 1 >= offsets[text_ids]
            matched_text_ids, group_starts = np.unique(
                text_ids[within_text], return_index=True
            )
            bitsets[matched_text_ids] |= np.bitwise_or.reduceat(
                self._owners[term_ids[within_text]], group_starts
            )
        return bitsets[codes]


class PeriodIndex:
    """Interval index that matches times against each search's inclusive bounds; ``None`` means unbounded."""

    def __init__(self, periods: Sequence[tuple[str | None, str | None]]) -> None:
        bounds = sorted(
            {bound for period in periods for bound in period if bound is not None}
        )
        self._bounds = np.array([bound.encode() for bound in bounds], dtype=object)
        # The bounds partition all strings into zones: odd zones are the bounds, even zones are the gaps around them.
        bound_to_zone = {bound: 2 * idx + 1 for idx, bound in enumerate(bounds)}
        zones = np.arange(2 * len(bounds) + 1)[:, None]
        start_zones = [bound_to_zone.get(start, 0) for start, _ in periods]
        end_zones = [bound_to_zone.get(end, len(zones)) for _, end in periods]
        self._by_zone = np.packbits(
            (zones >= start_zones) & (zones <= end_zones), axis=1
        )
        self._unconstrained = np.packbits(
            np.array([period == (None, None) for period in periods], bool)
        )

    def satisfied(self, column: pa.Array) -> np.ndarray:
        """Return a bitset of matching searches for each value."""
        times, codes = _dictionary_encode(column)
        zones = np.searchsorted(self._bounds, times, "left") + np.searchsorted(
            self._bounds, times, "right"
        )
        bitsets = self._by_zone[zones[codes]]
        bitsets[column.is_null().to_numpy(zero_copy_only=False)] = self._unconstrained
        return bitsets


class TopNPruner:
    """Track the ``n`` smallest sort keys seen per search, truncated to eight-byte prefixes.

    A hit whose prefix exceeds all of them sorts after ``n`` other hits regardless of the rest of its key,
    so it can be pruned.
    """

    def __init__(self, searches: int, n: int) -> None:
        self._least = np.full((searches, n), np.iinfo(np.uint64).max)

    def admit(
        self, sort_key: pa.Array, row_indices: np.ndarray, searches: np.ndarray
    ) -> np.ndarray:
        """Record a batch of hits and return a mask of those that can still be in the top ``n``."""
        texts, codes = _dictionary_encode(sort_key)
        keys = texts.astype("S8").view(">u8").astype(np.uint64)[codes[row_indices]]
        candidates = np.flatnonzero(keys < self._least[searches, -1])
        candidates = candidates[np.argsort(searches[candidates])]
        searches_to_update, group_starts = np.unique(
            searches[candidates], return_index=True
        )
        for idx, new_keys in zip(
            searches_to_update, np.split(keys[candidates], group_starts[1:])
        ):
            self._least[idx] = np.sort(np.concatenate([self._least[idx], new_keys]))[
                : self._least.shape[1]
            ]
        return keys <= self._least[searches, -1]


def find_hits(
    indexes: Sequence[TermIndex | PeriodIndex], columns: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and search indices of all hits, in row order."""
    bitsets = np.bitwise_and.reduce(
        [index.satisfied(column) for index, column in zip(indexes, columns)]
    )
    return np.divmod(
        np.flatnonzero(np.unpackbits(bitsets).view(bool)), 8 * bitsets.shape[1]
    )


def group_searches_by_row(
    row_indices: np.ndarray, searches: np.ndarray, batch_size: int
) -> pa.Array:
    """Group hits into one list of search indices per batch row. The hits must be sorted by row."""
    offsets = np.searchsorted(row_indices, np.arange(batch_size + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), searches.astype(np.int32))


def _dictionary_encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = column.cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()
