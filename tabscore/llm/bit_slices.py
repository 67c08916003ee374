"""Arithmetic on bit-sliced numbers (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced number stores one unsigned integer per row. The first axis indexes the bits, least significant
first, and the last axis indexes the 64-bit words of a row bitmap. Any axes in between are batch dimensions.
"""

from __future__ import annotations

import numpy as np

ALL_ONES = ~np.uint64(0)


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, one flag per row, into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of :func:`to_bitmaps` into flags, including the padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little")


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers to bit slices. The last axis of ``values`` indexes the rows."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack([to_bitmaps(values >> bit & 1 == 1) for bit in range(num_bits)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two numbers of the same shape with a ripple-carry adder, appending a slice if any row overflows."""
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    scratch = np.empty(left.shape[1:], np.uint64)
    carry[:] = 0
    for a, b, sum_slice in zip(left, right, total[:-1], strict=True):
        np.bitwise_xor(np.bitwise_xor(a, b, out=scratch), carry, out=sum_slice)
        carry &= scratch
        carry |= np.bitwise_and(a, b, out=scratch)
    return total if carry.any() else total[:-1]


def multiply(numbers: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each number in a batch by its corresponding non-negative factor using shift-and-add."""
    low_slices = []
    high_slices = np.zeros_like(numbers)
    for bit in range(int(factors.max(initial=0)).bit_length()):
        total = add(
            high_slices, numbers & np.where(factors >> bit & 1, ALL_ONES, 0)[:, None]
        )
        low_slices.append(total[:1].copy())
        high_slices[-1], high_slices[: len(total) - 1] = 0, total[1:]
    return np.concatenate([*low_slices, high_slices])


def add_up(numbers: np.ndarray) -> np.ndarray:
    """Sum over the second axis using an adder tree."""
    while (count := numbers.shape[1]) > 1:
        if count % 2:
            numbers = np.concatenate([numbers, np.zeros_like(numbers[:, :1])], axis=1)
        numbers = add(*np.split(numbers, 2, axis=1))
    return numbers[:, 0]


def top_k_rows(
    numbers: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch and row indices of the top ``k`` ``eligible`` rows for each number in a batch.

    Slices are scanned from the most significant bit down. Each row is either definitely ``above`` the k-th value,
    still ``tied`` with it, or eliminated. Rows tied after the last slice equal that value and are taken in row order.
    """
    above, tied = np.zeros_like(eligible), eligible
    for bitmap in numbers[::-1]:
        candidates = above | tied & bitmap
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        above = np.where(exceeds_k, above, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    remaining = k - np.bitwise_count(above).sum(axis=1, keepdims=True, dtype=np.int32)
    tied_flags = to_flags(tied)
    selected_ties = tied_flags & (
        np.cumsum(tied_flags, axis=1, dtype=np.int32) <= remaining
    )
    return np.divmod(
        np.flatnonzero((to_flags(above) | selected_ties).view(bool)),
        tied_flags.shape[1],
    )


def read(
    numbers: np.ndarray,
    batch_indices: np.ndarray,
    row_indices: np.ndarray,
    dtype: np.dtype,
) -> np.ndarray:
    """Decode the values at the given batch and row indices. ``dtype`` must be wide enough to hold them."""
    bits = numbers[:, batch_indices, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (bits.astype(dtype) << np.arange(len(bits)).astype(dtype)[:, None]).sum(
        axis=0
    )
