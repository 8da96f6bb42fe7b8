"""Arithmetic on bit-sliced integers: Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).

A *bitmap* has one bit per row, packed into 64-bit words along an array's last axis. *Slices* store one unsigned
integer per row, as one bitmap per bit position along the first axis, least significant first. Intermediate axes
index attributes or queries, and operations are vectorised over them.
"""

from functools import reduce

import numpy as np

# Subset sums are precomputed for attribute groups of this size, then looked up by every query.
ATTRIBUTES_PER_GROUP = 6


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack per-row 0/1 flags into bitmaps."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), np.uint8)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into one boolean per bit."""
    return np.unpackbits(
        np.ascontiguousarray(bitmaps).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Encode non-negative integers as bit slices, using as many slices as the largest value needs."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    return np.stack([to_bitmaps(values >> bit & 1) for bit in range(n_bits)])


def read_values(slices: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> list[int]:
    """Decode the values at the given (query, row) index pairs as arbitrary-precision integers."""
    bits = slices[:, queries, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
    packed = np.packbits(bits.T.astype(np.uint8), axis=1, bitorder="little")
    return [int.from_bytes(value.tobytes(), "little") for value in packed]


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced integers with a ripple-carry adder."""
    shorter, longer = sorted((left, right), key=len)
    total = np.empty(
        (len(longer) + 1, *np.broadcast_shapes(left.shape[1:], right.shape[1:])),
        np.uint64,
    )
    carry = total[-1]
    carry.fill(0)
    for bit, bitmap in enumerate(longer):
        half_sum = bitmap ^ shorter[bit] if bit < len(shorter) else bitmap
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(shorter):
            carry |= bitmap & shorter[bit]
    return total if carry.any() else total[:-1]


def subset_sums(attributes: np.ndarray) -> np.ndarray:
    """Compute all subset sums for each group of bit-sliced attributes, indexed by subset bitmask."""
    grouped = _group_attributes(attributes)
    sums = np.zeros_like(grouped[:1, :, :1])
    for attr_idx in range(ATTRIBUTES_PER_GROUP):
        sums_with_attr = add(sums, grouped[:, :, attr_idx : attr_idx + 1])
        sums = np.concatenate(
            [_pad_axis(sums, 0, len(sums_with_attr)), sums_with_attr], axis=2
        )
    return sums


def weighted_sums(sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Compute the bit-sliced inner product of each query's signed ``weights`` with every row, plus a constant bias.

    Each bit position of the weights selects a subset of each group. The two's complement sign bit has negative
    weight, so its sum is subtracted by adding the bitwise complement. This introduces the bias, which is also returned.
    """
    n_bits = int(np.abs(weights).max(initial=0)).bit_length() + 1
    weight_bits = (
        _group_attributes(weights) >> np.arange(n_bits).reshape(-1, 1, 1, 1) & 1
    )
    bitmasks = weight_bits @ (1 << np.arange(ATTRIBUTES_PER_GROUP))
    sums_by_bit = reduce(
        add,
        (
            sums[:, group].take(bitmasks[..., group], axis=1)
            for group in range(sums.shape[1])
        ),
    )
    sums_by_bit[:, -1] = ~sums_by_bit[:, -1]

    low_slices, total = [], sums_by_bit[:, 0]
    for bit in range(1, n_bits):
        low_slices.append(total[:1])
        total = add(total[1:], sums_by_bit[:, bit])
    return np.concatenate([*low_slices, total]), (2 ** len(sums_by_bit) - 1) << (
        n_bits - 1
    )


def top_rows(slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of each query's top ``k`` candidates by value. Ties go to the earlier row.

    Slices are scanned from the most significant down, leaving each row selected, eliminated or tied at the boundary.
    Rows still tied after the last slice have equal values and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    boundary = candidates
    for bitmap in slices[::-1]:
        greater = boundary & bitmap
        fits = np.bitwise_count(selected | greater).sum(axis=1, keepdims=True) <= k
        selected = np.where(fits, selected | greater, selected)
        boundary = np.where(fits, boundary ^ greater, greater)
    n_remaining = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int64
    )
    tied = to_flags(boundary)
    return to_flags(selected) | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= n_remaining
    )


def _pad_axis(values: np.ndarray, axis: int, length: int) -> np.ndarray:
    return np.pad(
        values,
        [
            (0, length - size if dim == axis else 0)
            for dim, size in enumerate(values.shape)
        ],
    )


def _group_attributes(values: np.ndarray) -> np.ndarray:
    """Split the attribute axis (axis 1) into one or more fixed-size groups, padding with zeros."""
    n_groups = max(1, -(-values.shape[1] // ATTRIBUTES_PER_GROUP))
    padded = _pad_axis(values, 1, n_groups * ATTRIBUTES_PER_GROUP)
    return padded.reshape(
        len(values), n_groups, ATTRIBUTES_PER_GROUP, *values.shape[2:]
    )
