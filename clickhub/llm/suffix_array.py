"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, 2016).

The first phase sorts suffixes into groups by their longest Lyndon prefix. It initially groups by
first byte and visits the groups in descending order. Each member's previous-smaller pointer leads
to the suffix whose prefix it extends, which moves into a new group just above its old one. The
second phase emits the groups in ascending order; members differ only after their common prefix, in
a suffix that has already been ranked.

Both phases process groups sequentially. To vectorize them, many independent strings (lanes) are
sorted at once, and each NumPy step handles the current group of every lane.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clickhub.llm.arrays import sliding_uint64, lengths_to_offsets, ranges, find_runs


class _Groups(NamedTuple):
    """The members of one finalized group per lane."""

    members: np.ndarray
    # The suffix array slots that the members occupy.
    slots: np.ndarray
    # Each member's group id (its first slot) plus the number of prefix repeats directly after it.
    classes: np.ndarray
    # The position of the suffix that follows those repeats.
    tails: np.ndarray


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix positions of each byte string in ``data``, in lexicographic order."""
    # A sentinel smaller than any byte precedes each lane and follows the last one.
    sentinels = lengths_to_offsets(lengths + 1)
    ranks = np.zeros(sentinels[-1] + 1, np.int32)
    for groups in reversed(list(_lyndon_groups(data, sentinels))):
        order = (groups.classes.astype(np.int64) << 32 | ranks[groups.tails]).argsort()
        ranks[groups.members[order]] = groups.slots
    slots = np.delete(ranks, sentinels)
    slots -= np.arange(1, len(lengths) + 1, dtype=np.int32).repeat(lengths)
    positions = np.empty(len(data), np.int32)
    positions[slots] = np.arange(len(data), dtype=np.int32)
    return positions


def _lyndon_groups(data: np.ndarray, sentinels: np.ndarray) -> Iterator[_Groups]:
    """Yield the finalized groups of each lane in descending order."""
    groups = _Partition(data, sentinels)
    # Doubly linked list of positions whose groups are not yet finalized. The entry to the left of
    # the current group's members is their previous smaller suffix.
    left = np.arange(-1, sentinels[-1], dtype=np.int32)
    right = left + 2
    lane_starts = sentinels[:-1]
    cursors = sentinels[1:] - 1
    while (is_active := cursors > lane_starts).any():
        lane_starts = lane_starts[is_active]
        cursors = cursors[is_active]
        group_starts = groups.ending_at[cursors]
        members, classes = groups.members(group_starts)
        # Consecutive members in the list are repeats of the same prefix and share a parent.
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = left[members[1:]] != members[:-1]
        bounds = is_boundary.nonzero()[0]
        repeat_counts = bounds[1:] - bounds[:-1]
        parents = left[members[bounds[:-1]]]
        tails = right[members[bounds[1:] - 1]]
        right[parents], left[tails] = tails, parents
        classes += (bounds[1:] - 1).repeat(repeat_counts) - np.arange(len(members))
        slots = ranges(group_starts, cursors + 1 - group_starts).astype(np.int32)
        yield _Groups(members, slots, classes, tails.repeat(repeat_counts))
        groups.promote(parents, repeat_counts)
        cursors = group_starts - 1


class _Partition:
    """An ordered partition of suffixes. Each group is a slot range identified by its first slot.

    Each new group writes its members to an append-only log. Members that later change group leave
    stale entries, which are skipped on read.
    """

    def __init__(self, data: np.ndarray, sentinels: np.ndarray):
        num_slots = int(sentinels[-1])
        tables = np.zeros((5, num_slots), np.int32)
        self.group_of, self.ending_at, self._size, self._log_start, self._log_length = (
            tables
        )
        self._log = np.empty(2 * num_slots, np.int32)
        self._logged = 0
        symbols = np.insert(
            data.astype(np.uint16) + 1, sentinels - np.arange(len(sentinels)), 0
        )
        for start, end in zip(sentinels[:-1].tolist(), sentinels[1:].tolist()):
            order = symbols[start:end].argsort(kind="stable") + start
            run_starts, sizes = find_runs(symbols[order])
            self._open(run_starts + start, sizes, order)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups' members in position order, and the group id of each."""
        lengths = self._log_length[groups]
        entries = self._log[ranges(self._log_start[groups], lengths)]
        group_ids = groups.repeat(lengths)
        is_current = self.group_of[entries] == group_ids
        return entries[is_current], group_ids[is_current]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their old ones, by ascending repeat count."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        run_starts, sizes = find_runs(keys[order])
        source_groups = keys[order[run_starts]] >> 32
        first_runs, run_counts = find_runs(source_groups)
        old_groups = source_groups[first_runs]
        last_runs = first_runs + run_counts - 1
        remaining = self._size[old_groups] - (
            run_starts[last_runs] + sizes[last_runs] - run_starts[first_runs]
        )
        self._size[old_groups] = remaining
        self.ending_at[old_groups + np.maximum(remaining - 1, 0)] = old_groups
        self._open(
            (old_groups + remaining - run_starts[first_runs]).repeat(run_counts)
            + run_starts,
            sizes,
            suffixes[order],
        )

    def _open(self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        self.group_of[members] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._log_length[groups] = sizes
        self._log_start[groups] = self._logged + sizes.cumsum() - sizes
        self._log[self._logged : self._logged + len(members)] = members
        self._logged += len(members)


def same_prefix_as_previous(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each sorted suffix shares its first ``length`` bytes with the previous one."""
    blocks = sliding_uint64(data)
    mask = np.uint64((1 << 8 * min(length, 8)) - 1)
    has_same_prefix = np.zeros(len(positions), bool)
    for chunk_start in range(1, len(positions), 1 << 15):
        slots = np.arange(chunk_start, min(chunk_start + (1 << 15), len(positions)))
        current = positions[slots].astype(np.int64)
        previous = positions[slots - 1].astype(np.int64)
        for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
            is_equal = (
                blocks[offset:][current] ^ blocks[offset:][previous]
            ) & mask == 0
            slots = slots[is_equal]
            current = current[is_equal]
            previous = previous[is_equal]
        has_same_prefix[slots] = True
    return has_same_prefix
