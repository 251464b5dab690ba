"""A bidirectional FM-index (Lam et al., 2009) over one task's words, with vectorized search.

Each word is stored as a cyclic string ending in a delimiter. A pattern's occurrences form one
interval in the suffix array of the words, and another in that of the reversed words. Tracking both
allows the pattern to be extended in either direction.
"""

from typing import NamedTuple

import numpy as np

from passagework.llm.arrays import lengths_to_offsets, runs

DELIMITER = 0
LEFT, RIGHT = -1, 1


class Matches(NamedTuple):
    """A batch of matches, each with its ``query`` index, two interval starts and interval size."""

    query: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> "Matches":
        return Matches(*(column[selector] for column in self))

    def joined(self, *others: "Matches") -> "Matches":
        return Matches(*map(np.concatenate, zip(self, *others)))

    def facing(self, direction: int) -> "Matches":
        """Swap the intervals for ``RIGHT``, which is a left extension of the reversed words."""
        return (
            self
            if direction == LEFT
            else self._replace(forward=self.backward, backward=self.forward)
        )


class _WaveletBwt:
    """A Burrows-Wheeler transform stored as a wavelet matrix to support any alphabet size."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_one = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, lengths_to_offsets(~is_one).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])
        starts, _ = runs(symbols)
        self._shift = lengths_to_offsets(np.bincount(symbols))
        self._shift[symbols[starts]] -= starts

    def prepend(self, matches: Matches, symbols: np.ndarray) -> Matches:
        """Prepend each symbol to its pattern and drop the patterns that no longer occur."""
        for bit, zero_ranks in self._levels:
            matches = self._descend(matches, zero_ranks, symbols >> bit & 1)
        return matches._replace(forward=matches.forward + self._shift[symbols]).take(
            matches.size > 0
        )

    def prepend_any(self, matches: Matches) -> tuple[Matches, np.ndarray]:
        """Return every one-symbol left extension that occurs, along with the prepended symbols."""
        symbols = np.zeros(len(matches.query), np.int64)
        for bit, zero_ranks in self._levels:
            matches = self._descend(matches, zero_ranks, 0).joined(
                self._descend(matches, zero_ranks, 1)
            )
            symbols = np.concatenate([symbols, symbols | 1 << bit])[matches.size > 0]
            matches = matches.take(matches.size > 0)
        return matches._replace(forward=matches.forward + self._shift[symbols]), symbols

    @staticmethod
    def _descend(
        matches: Matches, zero_ranks: np.ndarray, is_one: np.ndarray | int
    ) -> Matches:
        zeros_before = zero_ranks[matches.forward]
        zeros_within = zero_ranks[matches.forward + matches.size] - zeros_before
        return Matches(
            matches.query,
            np.where(
                is_one, zero_ranks[-1] + matches.forward - zeros_before, zeros_before
            ),
            matches.backward + is_one * zeros_within,
            np.where(is_one, matches.size - zeros_within, zeros_within),
        )


class FmIndex:
    """An FM-index over distinct ``words``, each identified by its position in the list."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(self.lengths + 1)
        self._starts, ends = offsets[:-1], offsets[1:] - 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(symbols, self.lengths.cumsum(), DELIMITER)

        next_pos = np.arange(1, offsets[-1] + 1)
        prev_pos = np.arange(-1, offsets[-1] - 1)
        next_pos[ends], prev_pos[self._starts] = self._starts, ends
        self._transforms, self._closed_words = {}, {}
        for direction, successors, predecessors in (LEFT, next_pos, prev_pos), (
            RIGHT,
            prev_pos,
            next_pos,
        ):
            suffix_array = _build_suffix_array(self._text, successors)
            self._transforms[direction] = _WaveletBwt(
                self._text[predecessors[suffix_array]]
            )
            # Suffixes that begin with a delimiter sort first, one per word.
            self._closed_words[direction] = np.searchsorted(
                ends, suffix_array[: len(words)]
            )

    def one_edit_away(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of ``words`` with the indexed words reachable by one edit in ``[start, end)``.

        Characters outside that range must match exactly, and the range is scanned in ``direction``.
        An edit either substitutes a greater character or deletes the last in a run of identical
        characters. Any two words at edit distance 1 are therefore paired in exactly one way.
        """
        lengths = self.lengths[words]
        if direction == LEFT:
            starts, ends = lengths - ends, lengths - starts

        def get_symbols(matches: Matches, step: int) -> np.ndarray:
            length = lengths[matches.query]
            pos = step if direction == RIGHT else length - 1 - step
            return self._text[self._starts[words[matches.query]] + pos % (length + 1)]

        def extend(matches: Matches, step: int, side: int = direction) -> Matches:
            extended = self._transforms[side].prepend(
                matches.facing(side), get_symbols(matches, step)
            )
            return extended.facing(side)

        # Prune exact matches with an interval of size 1, which can only be the query word itself.
        zeros = np.zeros(len(words), np.int64)
        seeds = Matches(np.arange(len(words)), zeros, zeros, zeros + len(self.lengths))
        exact = edited = completed = seeds.take(slice(0))
        step = 0
        while len(seeds.query):
            is_done = (lengths - ends)[seeds.query] == step
            exact, step = exact.joined(seeds.take(is_done)), step + 1
            seeds = extend(
                seeds.take(~is_done & (seeds.size > 1)), -1 - step, -direction
            )

        step = 0
        while len(exact.query) or len(edited.query):
            exact = exact.take((exact.size > 1) & (step < ends[exact.query]))
            editable = exact.take(step >= starts[exact.query])
            substitutions, symbols = self._transforms[direction].prepend_any(
                editable.facing(direction)
            )
            substitutions = substitutions.facing(direction).take(
                symbols > get_symbols(substitutions, step)
            )
            deletions = editable.take(
                get_symbols(editable, step) != get_symbols(editable, step + direction)
            )
            exact = extend(exact, step)
            edited = extend(edited, step).joined(substitutions, deletions)
            is_complete = lengths[edited.query] == step
            completed = completed.joined(edited.take(is_complete))
            edited = edited.take(~is_complete)
            step += 1
        return (
            words[completed.query],
            self._closed_words[direction][completed.facing(direction).forward],
        )


def _build_suffix_array(text: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Build the suffix array of distinct cyclic strings by prefix doubling."""
    keys = text.astype(np.int64)
    while True:
        while 0 < (bits := int(keys.max()).bit_length()) < 32:
            keys = keys << bits | keys[successors]
            successors = successors[successors]
        order = np.argsort(keys)
        _, run_lengths = runs(keys[order])
        if len(run_lengths) == len(keys):
            return order
        keys[order] = np.repeat(np.arange(len(run_lengths)), run_lengths)
