"""Group the suffixes of a text by common prefix, using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), but is only computed up to the required length.
"""

import numpy as np

from shortlist.llm.corpus import concat_ranges

_SYMBOL_BITS = 9
_FIRST_DEPTH = 4


def prefix_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position of ``text``. Two positions share an id iff they start the same ``length`` bytes."""
    symbols = np.append(text.astype(np.uint16) + 1, np.uint16(0))
    order = suffix_array(symbols)
    lcp = lcp_array(symbols[order - 1], length)
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(lcp < length)
    return classes[:-1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. ``symbols`` must end with a unique 0 sentinel."""
    n = len(symbols)
    bits = n.bit_length()
    padded = np.append(symbols, np.zeros(_FIRST_DEPTH, symbols.dtype)).astype(np.int64)
    keys = sum(
        padded[k : k + n] << (_SYMBOL_BITS * (_FIRST_DEPTH - 1 - k))
        for k in range(_FIRST_DEPTH)
    )
    order = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    tied = np.arange(n)
    rows = np.arange(n)
    depth = _FIRST_DEPTH
    while True:
        keys, tied = _sort_by_key(keys, tied, bits)
        order[rows] = tied
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_starts = np.maximum.accumulate(rows * is_group_start[:-1])
        rank[tied] = group_starts
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(unresolved):
            return order
        tied, rows = tied[unresolved], rows[unresolved]
        keys = group_starts[unresolved] << bits | rank[tied + depth]
        depth *= 2


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Pairs are packed into an int64 when they fit, which sorts several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the length of each BWT row's common prefix with the previous row, capped at ``limit``.

    Level ``k`` holds intervals of rows that share their first ``k`` symbols. Each interval is extended backwards by
    every symbol it contains. If a new interval ends at a boundary with no LCP value yet, that value is set to ``k``.
    Only those intervals advance to the next level. Rows still unset at the end have an LCP of at least ``limit``.
    """
    n = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    is_same_symbol = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(n, np.int32) for _ in range(3)
    )
    lf_mapping[by_symbol] = np.arange(n)
    prev_occurrence[by_symbol] = np.append(
        -1, np.where(is_same_symbol, by_symbol[:-1], -1)
    )
    next_occurrence[by_symbol] = np.append(
        np.where(is_same_symbol, by_symbol[1:], n), n
    )

    lcp = np.full(n + 1, limit, np.int32)
    lcp[[0, n]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for level in range(limit):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # A symbol's first and last rows map to the bounds of the extended interval. These intervals never overlap.
        first_rows = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, sizes)]]
        )
        last_rows = np.sort(
            lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, sizes)]]
        )
        is_unset = lcp[last_rows + 1] == limit
        starts = first_rows[is_unset]
        ends = last_rows[is_unset] + 1
        lcp[ends] = level
        if not len(starts):
            break
    return lcp[:n]
