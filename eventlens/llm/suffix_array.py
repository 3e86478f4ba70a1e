"""Linear-time suffix array construction (SA-IS) and permuted longest common prefix (PLCP) arrays.

Sorting follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009).
"""

from collections import defaultdict

import numpy as np

from eventlens.llm.arrays import counts_to_offsets, concat_ranges, run_offsets
from eventlens.llm.texts import sliding_uint64_view

_BYTE_SYMBOLS = 256
_MIN_MEAN_BUCKET_SIZE = 8
_COMPARISON_BATCH_SIZE = 2**14


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all suffixes of `text` in lexicographic order."""
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = np.frombuffer(text, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_common_prefixes(text: bytes, suffix_order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_order`, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only irreducible positions are compared directly.
    """
    size = len(text)
    symbols = np.frombuffer(text, np.uint8)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_order[1:]] = suffix_order[:-1]
    same_previous_byte = (symbols[positions - 1] == symbols[predecessors - 1]) & (
        positions > 0
    )
    irreducible = np.flatnonzero(
        ~same_previous_byte | (predecessors == 0) | (predecessors == size)
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    offsets = run_offsets(symbols)
    run_symbols = symbols[offsets[:-1]]
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(offsets)
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    def induced_sort(lms_suffixes: np.ndarray) -> np.ndarray:
        if run_symbols.max() <= min(
            _BYTE_SYMBOLS, len(symbols) // _MIN_MEAN_BUCKET_SIZE
        ):
            return _induced_sort_by_bucket(
                symbols.astype(np.uint16),
                concat_ranges(1, np.diff(offsets)),
                lms_suffixes,
            )
        return _induced_sort_sequential(symbols, is_s_type, lms_suffixes)

    # Inducing from unsorted leftmost S-type (LMS) suffixes sorts the LMS substrings.
    initial_order = induced_sort(lms_positions[np.argsort(symbols[lms_positions])])
    lms_order = (np.cumsum(is_lms) - 1)[initial_order[is_lms[initial_order]]]
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return induced_sort(lms_positions[lms_order])


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    is_new = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~is_new)
    counts = lengths[same_length]
    mismatches = (
        symbols[concat_ranges(starts[same_length], counts)]
        != symbols[concat_ranges(starts[same_length + 1], counts)]
    )
    is_new[same_length] = np.logical_or.reduceat(
        mismatches, counts_to_offsets(counts)[:-1]
    )
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = counts_to_offsets(is_new)
    return names


def _induced_sort_sequential(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes, then induce L-type suffixes left to right and S-type right to left."""
    bucket_offsets = counts_to_offsets(np.bincount(symbols)).astype(np.int32)
    buckets = symbols[lms_suffixes]
    tail_distances = np.cumsum(np.bincount(buckets))[buckets] - np.arange(
        len(lms_suffixes)
    )
    suffix_order = np.zeros(len(symbols), np.int32)
    suffix_order[bucket_offsets[buckets + 1] - tail_distances] = lms_suffixes

    # Memoryviews yield Python ints, which are several times faster in loops than NumPy scalars.
    slots, heads, tails = map(
        memoryview,
        (suffix_order, bucket_offsets[:-1].copy(), bucket_offsets[1:].copy()),
    )
    prev_l_symbols = memoryview(np.roll(symbols * ~is_s_type, 1))
    prev_s_symbols = memoryview(np.roll(symbols * is_s_type, 1))
    for suffix in slots:
        if bucket := prev_l_symbols[suffix]:
            slot = heads[bucket]
            slots[slot], heads[bucket] = suffix - 1, slot + 1
    for suffix in slots[::-1]:
        if bucket := prev_s_symbols[suffix]:
            slot = tails[bucket] - 1
            slots[slot], tails[bucket] = suffix - 1, slot
    return suffix_order


def _induced_sort_by_bucket(
    symbols: np.ndarray, run_lengths: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Compute the same order as `_induced_sort_sequential`, vectorized for small alphabets."""
    alphabet = np.flatnonzero(np.bincount(symbols)).tolist()
    empty = lms_suffixes[:0]

    def group_by_bucket(suffixes: np.ndarray) -> dict[int, np.ndarray]:
        suffixes = suffixes[np.argsort(symbols[suffixes], kind="stable")]
        buckets = symbols[suffixes]
        offsets = run_offsets(buckets).tolist()
        return {
            int(buckets[start]): suffixes[start:end]
            for start, end in zip(offsets, offsets[1:])
        }

    def scan_buckets(
        buckets: list[int], seeds: dict, comparator: np.ufunc
    ) -> dict[int, np.ndarray]:
        pending, sorted_buckets = defaultdict(list), {}
        for bucket in buckets:
            # A run of equal symbols induces suffixes into its own bucket, one position per round.
            run_ends = np.concatenate([empty, *pending.pop(bucket, ())])
            lengths = run_lengths[run_ends]
            depths = concat_ranges(0, lengths)
            run_suffixes = np.repeat(run_ends, lengths) - depths
            sorted_buckets[bucket] = run_suffixes[np.argsort(depths, kind="stable")]
            prev_positions = (
                np.concatenate((sorted_buckets[bucket], seeds.get(bucket, empty))) - 1
            )
            induced = prev_positions[
                (prev_positions >= 0) & comparator(symbols[prev_positions], bucket)
            ]
            for target, suffixes in group_by_bucket(induced).items():
                pending[target].append(suffixes)
        return sorted_buckets

    l_suffixes = scan_buckets(alphabet, group_by_bucket(lms_suffixes), np.greater)
    s_suffixes = scan_buckets(
        alphabet[::-1], {key: part[::-1] for key, part in l_suffixes.items()}, np.less
    )
    parts = (
        part
        for bucket in alphabet
        for part in (l_suffixes[bucket], s_suffixes[bucket][::-1])
    )
    return np.concatenate([[len(symbols) - 1], *parts])


def _match_lengths(text: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing larger blocks as fewer pairs remain."""
    uint64_view = sliding_uint64_view(text)
    size = len(text)
    max_lengths = size - np.maximum(left, right)
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(
            max(1, _COMPARISON_BATCH_SIZE // len(active))
        )
        left_positions, right_positions = (
            np.minimum(starts[active, None] + offsets, size) for starts in (left, right)
        )
        mismatches = (uint64_view[left_positions] ^ uint64_view[right_positions]).view(
            np.uint8
        ) != 0
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), mismatches.shape[1]
        )
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
