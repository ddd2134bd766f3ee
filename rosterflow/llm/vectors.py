"""Small numpy building blocks for the work inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

T = TypeVar("T")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as a little-endian number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each of some non-empty ranges of bytes."""
    lanes = (lengths + 7) >> 3
    owner, step = expand_group_indices(lanes)
    bounds = offsets(lanes)
    values = sliding_uint64(data)[starts[owner] + 8 * step]
    values[bounds[1:] - 1] <<= (8 * (-lengths % 8)).astype(np.uint64)
    terms = mix64(values + (step + 1).astype(np.uint64) * GOLDEN_GAMMA)
    return mix64(np.add.reduceat(terms, bounds[:-1]) + lengths.astype(np.uint64))


def hash_short_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Another 64-bit hash of ranges. It pads all of them to the longest, and is much faster if that one is short."""
    width = -(-int(lengths.max()) // 8) * 8
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts].view("<u8")
    rows &= (np.tri(width + 1, width, -1, np.uint8) * 0xFF).view("<u8")[lengths]
    # Padding is 0, which scrambles to 0 and so adds nothing.
    factors = mix64(np.arange(1, width // 8 + 1, dtype=np.uint64)) | 1
    return mix64(mix64(rows) @ factors + lengths.astype(np.uint64))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes, its group and its place in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - offsets(counts)[owner]


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first one or differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every full window, found by doubling the window."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def group_ids(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal where the values are."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.intp)


def group_min(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every member, the least value in its group."""
    least = np.empty_like(values)
    least[groups] = values
    np.minimum.at(least, groups, np.ascontiguousarray(values))
    return least[groups]


def group_any(groups: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """For every member, whether any in its group is flagged."""
    flagged = np.zeros(len(groups), bool)
    flagged[groups[flags]] = True
    return flagged[groups]


def members_by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every group number, none of them negative, with the rising indexes of its members."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    firsts = np.flatnonzero(changes(groups[order]))
    return zip(groups[order[firsts]].tolist(), np.split(order, firsts)[1:], strict=True)


def batch_by_size(
    items: Iterable[T], limit: int, size: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Consecutive items in lists, each of which ends as soon as its items' sizes reach the limit."""
    block, total = [], 0
    for item in items:
        block.append(item)
        total += size(item)
        if total >= limit:
            yield block
            block, total = [], 0
    if block:
        yield block
