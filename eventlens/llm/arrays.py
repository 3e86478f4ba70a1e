"""Small numpy helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto random-looking ones (the SplitMix64 finaliser)."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the group that `offsets` put it in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` with `count` numbers each, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    edges[0] = edges[-1] = True
    for column in columns:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed `limit` by less than their last item."""
    edges = run_offsets(counts_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, edges, edges[1:])


def parity_bitmaps(
    hashes: np.ndarray, owners: np.ndarray, count: int, words: int
) -> np.ndarray:
    """For each of `count` multisets of hashes, a bitmap in which every member flips one bit."""
    bits = 64 * words
    places = owners * bits + (hashes % np.uint64(bits)).view(np.int64)
    odd = np.bincount(places, minlength=count * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64).reshape(count, words)


def symmetric_difference_lower_bound(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """A lower bound on the symmetric difference of pairs of multisets, from `parity_bitmaps`."""
    return np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1, dtype=np.int64)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to a forest in which `roots` names each node's least reachable node."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots[:] = jumped
