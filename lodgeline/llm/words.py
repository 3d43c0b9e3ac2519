"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lodgeline.llm.arrays import offsets_from_lengths

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Sentinel code for non-word characters. Word characters have larger codes.
_GAP = 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ (values >> 31)


def is_not_space(character: str) -> bool:
    """Return whether a character is part of a whitespace-delimited word."""
    return not character.isspace()


class RangeHashes:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _GOLDEN, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._falling_powers = powers[::-1]
        self._unshift = np.uint64(pow(_GOLDEN, -len(values), 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a hash for each range that depends only on its values, not its position."""
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._falling_powers[starts]
            * self._unshift
        )


class Words:
    """The ordered words of a batch of texts: runs of characters matching `is_word_char`, compared in lowercase.

    `starts` and `ends` are code point offsets into `characters`, which holds all texts with a newline around each.
    Text `i` starts at `text_starts[i]` and contains the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, is_word_char: Callable[[str], bool]):
        strings = texts.to_pylist()
        self.characters = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(self.characters))
        codes = np.zeros(alphabet[-1] + 1, np.uint64)
        codes[alphabet] = [
            ord(char.lower()[0]) + _GAP + 1 if is_word_char(char) else _GAP
            for char in map(chr, alphabet)
        ]
        normalized = codes[self.characters]

        word_boundaries = np.flatnonzero(np.diff(normalized != _GAP)) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.text_starts = offsets_from_lengths([len(text) + 1 for text in strings]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.text_of_word = np.repeat(np.arange(len(strings)), np.diff(self.bounds))
        self.spellings = RangeHashes(normalized)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.spellings.of(self.starts, self.ends)

    def opens_text(self) -> np.ndarray:
        """Return a boolean mask marking the first word of each text."""
        return np.diff(self.text_of_word, prepend=-1) > 0

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the spans from word `first` to word `last`, relative to each text."""
        text_start = self.text_starts[self.text_of_word[first]]
        return self.starts[first] - text_start, self.ends[last] - text_start
