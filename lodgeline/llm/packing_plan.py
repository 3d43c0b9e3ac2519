"""Compute a sequence packing plan from a histogram of chunk lengths.

Chunks of the same length are interchangeable, so a corpus of any size can be planned from at most `capacity` counts.
The result is the same as applying the packing rules to one chunk at a time.
"""

from __future__ import annotations

import bisect
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of chunks of one `length` to `sequences` consecutive sequences, starting at `first_sequence`.

    Every sequence gets `each` chunks, starting at `offset`. Chunks are taken in rank order from `first_rank`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return the lengths of up to three chunks, one of `length`, that share a sequence in some optimal packing.

    Applies the dominance tests of Martello and Toth's reduction (Discrete Applied Mathematics 28, 1990): any other
    chunks that fit alongside this one could be swapped with the selected ones. Returns None if no test applies.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts - (np.arange(len(counts)) == length)
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(other_counts[: free_space + 1], 3)
    )
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if largest == free_space:
        return length, largest
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more chunks fit. Pair each candidate with the longest preceding candidate that still fits.
    partners = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if largest >= np.where(partners >= 0, candidates + candidates[partners], 0).max():
        return length, largest
    if partners[-1] >= 0:
        partner_length = int(candidates[partners[-1]])
        longer = candidates[candidates > partner_length]
        if len(longer) < 2 or longer[:2].sum() > free_space:
            return length, largest, partner_length
    return None


class PackingPlan:
    """The `placements` of all chunks into `sequences` sequences. The first `fixed` come from the reduction step."""

    def __init__(self, counts_by_length: Mapping[int, int], capacity: int):
        if any(
            length is None or not 1 <= length <= capacity for length in counts_by_length
        ):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
        self._capacity = capacity
        self._all = np.array(
            [counts_by_length.get(length, 0) for length in range(capacity + 1)],
            np.int64,
        )
        self._left = self._all.copy()
        self.placements: list[Placement] = []
        self.sequences = 0
        while self._fix_dominant_sets():
            pass
        self.fixed = self.sequences
        self._best_fit_decreasing()

    def _lengths_left(self) -> list[int]:
        return np.flatnonzero(self._left)[::-1].tolist()

    def _place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        offset: int,
    ) -> None:
        first_rank = int(self._all[length] - self._left[length])
        self.placements.append(
            Placement(
                length, first_rank, first_sequence, num_sequences, per_sequence, offset
            )
        )
        self._left[length] -= num_sequences * per_sequence

    def _fix_dominant_sets(self) -> bool:
        """Run one reduction pass, longest chunk first, and return whether anything was placed.

        A set remains dominant as chunks are removed, so all of its copies are placed at once.
        """
        initial_sequences = self.sequences
        for length in self._lengths_left():
            while self._left[length] and (members := dominant_set(self._left, length)):
                copies = min(
                    int(self._left[member]) // members.count(member)
                    for member in members
                )
                for index, member in enumerate(members):
                    self._place(member, self.sequences, copies, 1, sum(members[:index]))
                self.sequences += copies
        return self.sequences > initial_sequences

    def _best_fit_decreasing(self) -> None:
        # Ranges of identically filled sequences, as (free space, first sequence, count), sorted fullest first.
        open_ranges: list[tuple[int, int, int]] = []
        for length in self._lengths_left():
            while remaining := int(self._left[length]):
                best_fit = bisect.bisect_left(open_ranges, (length,))
                if best_fit < len(open_ranges):
                    free_space, first, count = open_ranges.pop(best_fit)
                else:
                    free_space = self._capacity
                    first = self.sequences
                    count = max(remaining // (self._capacity // length), 1)
                    self.sequences += count
                # Once a sequence takes a chunk, it remains the best fit until no more chunks of this length fit.
                per_sequence = min(free_space // length, remaining)
                num_used = min(count, remaining // per_sequence)
                self._place(
                    length, first, num_used, per_sequence, self._capacity - free_space
                )
                bisect.insort(
                    open_ranges, (free_space - per_sequence * length, first, num_used)
                )
                if num_used < count:
                    bisect.insort(
                        open_ranges, (free_space, first + num_used, count - num_used)
                    )
