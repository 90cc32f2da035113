"""Blockwise suffix sorting with a difference cover, run within a single task.

Based on Karkkainen, "Fast BWT in small space by blockwise suffix sorting" (2007). For any two
positions there is a shift below ``COVER_PERIOD`` that maps both to sampled positions. Once the
sample is ranked, two suffixes with the same leading bytes can be compared by rank, regardless of
the length of their common prefix. Only those ranks and one bucket of suffixes are held at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import run_start_mask, sliding_uint64_view

COVER_PERIOD = 32
# Every residue modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 1 << 16

_shift_in_cover = np.isin(
    (np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_SHIFT = (_shift_in_cover[:, None] & _shift_in_cover).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


def iter_sorted_buckets(
    text: bytes, starts: np.ndarray, depth: int, bucket_size: int = SUFFIXES_PER_BUCKET
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of ``starts`` in buckets, sorted by the first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Each bucket is yielded with a mask marking
    the suffixes that differ from their predecessor within those bytes.
    """
    if not len(starts):
        return
    sample = _CoverSample(text, depth)
    prefix_keys = sample.key(starts, 0, depth)
    splitters = np.unique(np.sort(prefix_keys[::64])[:: max(bucket_size // 64, 1)])[1:]
    buckets = splitters.searchsorted(prefix_keys, "right").astype(
        np.min_scalar_type(len(splitters))
    )
    del prefix_keys
    for bucket in range(len(splitters) + 1):
        order, is_run_start = sample.sort_by_head(
            starts[buckets == bucket], min(depth, COVER_PERIOD)
        )
        sample.settle_ties(order, is_run_start)
        yield order, is_run_start


class _CoverSample:
    """Difference cover sample, ranked by the first ``reach`` bytes and used to compare suffixes."""

    def __init__(self, text: bytes, depth: int):
        self.eights = sliding_uint64_view(text + bytes(2 * COVER_PERIOD + 8), ">")
        self.depth = depth
        # The ranked prefix must end within ``depth`` after any shift.
        self.reach = max(depth - COVER_PERIOD + 1, 0) // COVER_PERIOD * COVER_PERIOD
        positions = (
            np.arange(0, len(text) + COVER_PERIOD, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
        self.ranks = np.zeros(
            len(positions) + self.reach // COVER_PERIOD * len(DIFFERENCE_COVER),
            np.int32,
        )
        if self.reach:
            self._rank(positions[positions < len(text)])

    def key(self, positions: np.ndarray, offset: int, end: int) -> np.ndarray:
        """Return each suffix's eight bytes at ``offset``, truncated at ``end``, as an integer key."""
        return self.eights[offset:][positions] >> np.uint64(
            8 * max(offset + 8 - end, 0)
        )

    def sort_by_head(
        self, positions: np.ndarray, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = self.key(positions, 0, prefix_length)
        key_order = keys.argsort()
        order = positions[key_order]
        is_run_start = run_start_mask(keys[key_order])
        for offset in range(8, prefix_length, 8):
            _break_ties(order, is_run_start, self.key(order, offset, prefix_length))
        return order, is_run_start

    def settle_ties(self, order: np.ndarray, is_run_start: np.ndarray) -> None:
        """Break remaining ties in place with a three-way quicksort vectorised over all tied runs."""
        tied = np.flatnonzero(_is_tied(is_run_start))
        while len(tied):
            suffixes = order[tied]
            tied_start_mask = is_run_start[tied]
            run_starts = np.flatnonzero(tied_start_mask)
            run_lengths = np.diff(run_starts, append=len(tied))
            comparisons = self._compare(
                suffixes,
                np.repeat(suffixes[run_starts + run_lengths // 2], run_lengths),
            )
            _break_ties(suffixes, tied_start_mask, comparisons)
            order[tied], is_run_start[tied] = suffixes, tied_start_mask
            tied = tied[(comparisons != 0) & _is_tied(tied_start_mask)]

    def _rank(self, positions: np.ndarray) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus a multiple of the period is also sampled.
        """
        order, is_run_start = self.sort_by_head(positions, COVER_PERIOD)
        order = _to_sample_index(order)
        prefix_length = COVER_PERIOD
        self.ranks[order] = is_run_start.cumsum()
        while prefix_length < self.reach:
            step = min(prefix_length, self.reach - prefix_length)
            _break_ties(
                order,
                is_run_start,
                self.ranks[order + step // COVER_PERIOD * len(DIFFERENCE_COVER)],
            )
            self.ranks[order] = is_run_start.cumsum()
            prefix_length += step

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first ``COVER_PERIOD`` bytes, returning -1, 0 or 1."""
        shift = _SHIFT[left % COVER_PERIOD, right % COVER_PERIOD]
        ranks = self.ranks
        comparisons = np.sign(
            ranks[_to_sample_index(left + shift)]
            - ranks[_to_sample_index(right + shift)]
        )
        unresolved = np.flatnonzero((comparisons == 0) & (left != right))
        for offset in range(self.reach, self.depth, 8):
            left_keys, right_keys = (
                self.key(side[unresolved], offset, self.depth) for side in (left, right)
            )
            mismatch = left_keys != right_keys
            comparisons[unresolved[mismatch]] = np.where(
                left_keys[mismatch] < right_keys[mismatch], -1, 1
            )
            unresolved = unresolved[~mismatch]
        return comparisons


def _to_sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _break_ties(order: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort every run of ties by ``keys``. All three arrays are modified in place."""
    key_changes = np.flatnonzero(run_start_mask(keys) & ~is_run_start)
    if not len(key_changes):
        return
    run_ids = is_run_start.cumsum()
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[key_changes]] = True
    indices = np.flatnonzero(needs_sort[run_ids])
    key_order = indices[keys[indices].argsort()]
    # Sorting packed (run ID, key rank) integers is equivalent to a stable sort, but much faster.
    sorted_indices = key_order[
        np.sort(run_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    order[indices], keys[indices] = order[sorted_indices], keys[sorted_indices]
    is_run_start[indices] |= run_start_mask(keys[indices])
