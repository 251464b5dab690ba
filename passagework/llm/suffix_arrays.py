"""In-memory suffix arrays for a single task's data, sorted by the first ``depth`` symbols."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from passagework.llm.arrays import lengths_to_offsets, concat_ranges, runs
from passagework.llm.texts import uint64_windows


def two_stage_sort(data: bytes, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, treating it as zero-padded at the end.

    Stage one sorts only the S-type suffixes, which are smaller than their successors. Stage two
    induces the order of the remaining (L-type) suffixes: it scans the first-byte buckets in order
    and writes each L-type predecessor to the next free slot of its bucket (Itoh and Tanaka, 1999).
    """
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = np.empty(len(symbols), np.int64)
    if not data:
        return suffix_array
    starts, lengths = runs(symbols)
    is_s_type = np.repeat(
        np.append(symbols[starts[:-1]] < symbols[starts[1:]], False), lengths
    )
    bucket_offsets = lengths_to_offsets(np.bincount(symbols, minlength=256))

    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(symbols[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    next_free = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[follows_l_type[successors]] - 1
        first_bytes = symbols[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce(np.array([len(symbols)]))
    for symbol in range(256):
        cursor, end = bucket_offsets[symbol : symbol + 2]
        while cursor < end:
            # A run of identical bytes appends to the bucket currently being scanned.
            filled_end = next_free[symbol] if cursor < next_free[symbol] else end
            induce(suffix_array[cursor:filled_end])
            cursor = filled_end
    return suffix_array


def _sort_directly(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, breaking ties by string comparison."""
    prefixes = uint64_windows(data)[suffixes].byteswap()
    order = np.argsort(prefixes)
    suffixes, (_, run_lengths) = suffixes[order], runs(prefixes[order])
    tied_idx = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    width = max(depth, 8)
    strings = sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)
    strings = strings[suffixes[tied_idx]].view(f"S{width}").ravel()
    suffixes[tied_idx] = suffixes[tied_idx[np.argsort(strings, kind="stable")]]
    return suffixes


def compute_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) length with the previous, up to ``depth``.

    If two adjacent suffixes share a first byte and their successors are also adjacent, their LCP
    is the successors' LCP plus one. Only the last pair in each such chain is compared directly.
    """
    size = len(suffix_array)
    if not size:
        return np.zeros(0, np.int64)
    symbols = np.frombuffer(data, np.uint8)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    is_chained = (np.diff(prev_suffix) == 1) & (symbols == symbols[prev_suffix])[:-1]
    chain_ends = np.append(np.flatnonzero(~is_chained), size - 1)

    windows = uint64_windows(data + bytes(depth))
    neighbours = prev_suffix[chain_ends]
    end_lcp = np.zeros(len(chain_ends), np.int64)
    active = np.arange(len(chain_ends))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[chain_ends[active] + offset] ^ windows[neighbours[active] + offset]
        )
        end_lcp[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        active = active[diff_bits == 0]
    lcp = (
        np.repeat(chain_ends + end_lcp, np.diff(chain_ends, prepend=-1))[suffix_array]
        - suffix_array
    )
    lcp[0] = 0
    return np.minimum(lcp, depth)


def doubling_sort(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of integer tokens and each entry's rank, using prefix doubling.

    Adjacent entries have the same rank if and only if their first ``depth`` tokens match.
    """
    keys, prefix_len = tokens, 1
    while True:
        suffix_array = np.argsort(keys)
        _, run_lengths = runs(keys[suffix_array])
        ranks = np.repeat(np.arange(1, len(run_lengths) + 1), run_lengths)
        if prefix_len >= depth:
            return suffix_array, ranks
        step = min(prefix_len, depth - prefix_len)
        rank_by_pos = np.zeros(len(tokens) + step, np.int64)
        rank_by_pos[suffix_array] = ranks
        keys = rank_by_pos[:-step] << 32 | rank_by_pos[step:]
        prefix_len = prefix_len + step
