"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all groups at each level."""

import numpy as np

from onblocks.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    find_run_offsets,
)

SHALLOW_BYTES = 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Return them and the equal-prefix group boundaries.

    Every suffix must have at least `depth` bytes. `shallow_depth` must be a multiple of eight and at most `depth`.
    """
    # Big-endian 64-bit words compare numerically in the same order as their bytes do lexicographically.
    words = sliding_uint64(data, ">").astype(np.uint64)
    bucket_keys = (words[starts] >> np.uint64(48)).astype(np.uint16)
    bucket_order = np.argsort(bucket_keys, kind="stable")
    suffixes = starts[bucket_order]
    is_group_start = np.zeros(len(starts) + 1, bool)
    is_group_start[find_run_offsets(bucket_keys[bucket_order])] = True
    _multikey_quicksort(words, suffixes, is_group_start, shallow_depth)
    if depth > shallow_depth:
        _blind_trie_sort(data, words, suffixes, is_group_start, shallow_depth, depth)
    return suffixes, np.flatnonzero(is_group_start)


def _find_tied_groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and size of each group with more than one suffix."""
    bounds = np.flatnonzero(is_group_start)
    sizes = np.diff(bounds)
    return bounds[:-1].compress(sizes > 1), sizes.compress(sizes > 1)


def _multikey_quicksort(
    words: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, max_depth: int
) -> None:
    """Partition each group three ways around a pivot word. Only the equal partition advances to the next word."""
    rng = np.random.default_rng(0)
    offsets, sizes = _find_tied_groups(is_group_start)
    depths = np.zeros(len(offsets), np.int64)
    # A cursor is a suffix's start offset plus the length of the common prefix matched so far in its group.
    cursors = suffixes[concat_ranges(offsets, sizes)]
    while len(offsets):
        group_starts = lengths_to_offsets(sizes)[:-1]
        keys = words[cursors]
        pivots = np.repeat(
            keys[group_starts + (sizes * rng.random()).astype(np.int64)], sizes
        )
        is_less, is_equal = keys < pivots, keys == pivots
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (is_less, is_equal)
        )

        parts = [
            cursors.compress(is_less),
            cursors.compress(is_equal) + 8,
            cursors.compress(~(is_less | is_equal)),
        ]
        cursors = np.concatenate(parts)
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + 8, depths])
        is_group_start[offsets] = True

        is_active = (sizes > 1) & (depths < max_depth)
        cursor_mask = np.repeat(is_active, sizes)
        done = np.flatnonzero(~is_active & (sizes > 0))
        suffixes[concat_ranges(offsets[done], sizes[done])] = cursors.compress(
            ~cursor_mask
        ) - np.repeat(depths[done], sizes[done])
        cursors = cursors.compress(cursor_mask)
        offsets, sizes, depths = (
            column.compress(is_active) for column in (offsets, sizes, depths)
        )


def _blind_trie_sort(
    data: np.ndarray,
    words: np.ndarray,
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    start_depth: int,
    depth: int,
) -> None:
    """Sort each remaining tied group with a blind trie, built top-down.

    A node stores only the first offset at which its suffixes differ and has one child per byte value at that offset.
    Common bytes between nodes are skipped without adding levels. The leaves, left to right, are the sorted suffixes.
    """
    offsets, sizes = _find_tied_groups(is_group_start)
    while len(offsets):
        group_starts = lengths_to_offsets(sizes)[:-1]
        members = suffixes[concat_ranges(offsets, sizes)]
        representatives = np.repeat(members[group_starts], sizes)
        differences = [
            np.bitwise_or.reduceat(
                words[word_offset:][members] ^ words[word_offset:][representatives],
                group_starts,
            )
            for word_offset in range(start_depth, depth, 8)
        ]
        differences[-1] &= ~np.uint64(0) << np.uint64(8 * (-depth % 8))
        inner_nodes = np.flatnonzero(np.bitwise_or.reduce(differences))
        differing_bytes = (
            np.stack([word[inner_nodes] for word in differences], axis=1)
            .astype(">u8")
            .view(np.uint8)
        )
        lcp = start_depth + (differing_bytes != 0).argmax(axis=1)

        indices = concat_ranges(offsets[inner_nodes], sizes[inner_nodes])
        members = suffixes[indices]
        keys = (
            np.repeat(inner_nodes << 8, sizes[inner_nodes])
            | data[members + np.repeat(lcp, sizes[inner_nodes])]
        )
        order = np.argsort(keys, kind="stable")
        suffixes[indices] = members[order]
        child_bounds = find_run_offsets(keys[order])
        offsets = indices[child_bounds[:-1]]
        sizes = np.diff(child_bounds)
        is_group_start[offsets] = True
        offsets = offsets.compress(sizes > 1)
        sizes = sizes.compress(sizes > 1)
