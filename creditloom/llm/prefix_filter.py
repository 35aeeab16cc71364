"""Candidate filters for an exact set-similarity join, applied to arrays of prefix entries.

Under a global token order, two similar sets share a token near the start of both (prefix filter),
have nearly the same size (length filter), and have enough tokens left after the first shared one
(positional filter; Xiao et al., 2008). The Hamming distance of their parity bitmaps is also at most
the size of their symmetric difference (Sandes et al., 2017). No filter produces false negatives.
"""

from collections.abc import Iterator

import numpy as np

from creditloom.llm.components import find_component_roots
from creditloom.llm.text_arrays import (
    group_indices,
    positions_in_group,
    split_ranges_by_size,
)

# Supported bitmap widths in 64-bit words. A bitmap has about one bit per token.
BITMAP_WIDTHS = (1, 2, 4, 8, 16)

_PAIRS_PER_STEP = 200_000
_SIZE_BITS, _TIE_BITS = 20, 12


def entry_dtype(width: int) -> np.dtype:
    """Return the dtype of a prefix entry; ``rest`` counts its token and the line's later tokens."""
    return np.dtype(
        [
            ("key", "u4"),
            ("doc_id", "i8"),
            ("line_no", "i4"),
            ("size", "i4"),
            ("rest", "i4"),
            ("bitmap", "u8", (width,)),
        ]
    )


def build_prefix_entries(
    tokens: np.ndarray,
    sizes: np.ndarray,
    doc_ids: np.ndarray,
    line_nos: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(width, entries, prefix_tokens)`` per bitmap width, leaving each entry's key unset.

    ``tokens`` holds each line's distinct tokens, rarest first. A pair is compared at the width of
    its shorter line, so a line also gets entries at the width of its shortest possible match.
    """
    min_match_sizes = -(-sizes * percent // 100)
    starts = np.cumsum(sizes) - sizes
    size_limits = 64 * np.array(BITMAP_WIDTHS[:-1])
    min_width_idx = np.searchsorted(size_limits, min_match_sizes)
    max_width_idx = np.searchsorted(size_limits, sizes)
    for width_idx, width in enumerate(BITMAP_WIDTHS):
        lines = np.flatnonzero(
            (sizes > 0) & (min_width_idx <= width_idx) & (width_idx <= max_width_idx)
        )
        if not len(lines):
            continue
        line_tokens = tokens[
            np.repeat(starts[lines], sizes[lines]) + positions_in_group(sizes[lines])
        ]
        prefix_lengths = (sizes - min_match_sizes + 1)[lines]
        line_idx = np.repeat(lines, prefix_lengths)
        positions = positions_in_group(prefix_lengths)
        entries = np.zeros(len(line_idx), entry_dtype(width))
        entries["doc_id"], entries["line_no"] = doc_ids[line_idx], line_nos[line_idx]
        entries["size"], entries["rest"] = sizes[line_idx], sizes[line_idx] - positions
        entries["bitmap"] = np.repeat(
            _build_bitmaps(line_tokens, sizes[lines], width), prefix_lengths, axis=0
        )
        yield width, entries, tokens[starts[line_idx] + positions]


def find_candidate_stars(
    entries: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the entries by linking pairs that share a key and pass all filters.

    Returns aligned arrays of hub and leaf entries. The hub is the earliest line in its cluster.
    """
    size_limit = 2**_SIZE_BITS - 1
    sizes = np.minimum(entries["size"], size_limit).astype(np.uint64)
    tiebreakers = entries["bitmap"][:, 0] % np.uint64(2**_TIE_BITS - 3)
    sort_keys = (
        entries["key"].astype(np.uint64) << _SIZE_BITS | sizes
    ) << _TIE_BITS | tiebreakers
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order] >> _TIE_BITS
    bitmaps = entries["bitmap"][order]
    sizes, suffix_lengths = (
        entries[name][order].astype(np.int64) for name in ("size", "rest")
    )
    max_match_sizes = np.clip(
        suffix_lengths * (100 + percent) // percent - sizes, 0, size_limit
    ).astype(np.uint64)
    window_ends = np.searchsorted(
        sort_keys, sort_keys >> _SIZE_BITS << _SIZE_BITS | max_match_sizes, "right"
    )

    def passes_filters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            suffix_lengths[right], (total_size - hamming_distance) // 2
        )
        return max_overlap * (100 + percent) >= total_size * percent

    # Duplicates sort next to each other. Chain them first to avoid comparing all pairs in a chain.
    probe_idx = np.flatnonzero(window_ends > np.arange(len(order)) + 1)
    is_chain_start = np.ones(len(order), bool)
    is_chain_start[probe_idx + 1] = ~passes_filters(probe_idx, probe_idx + 1)
    chain_ids = np.cumsum(is_chain_start) - 1
    chain_ends = np.append(np.flatnonzero(is_chain_start)[1:], len(order))[
        chain_ids[probe_idx]
    ]
    candidate_counts = np.maximum(window_ends[probe_idx] - chain_ends, 0)

    edge_batches = [np.empty(0, np.int64)]
    for start, end in split_ranges_by_size(candidate_counts, _PAIRS_PER_STEP):
        batch_counts = candidate_counts[start:end]
        left = np.repeat(probe_idx[start:end], batch_counts)
        right = np.repeat(chain_ends[start:end], batch_counts) + positions_in_group(
            batch_counts
        )
        passed = passes_filters(left, right)
        edge_batches.append(
            np.unique(chain_ids[left[passed]] << 32 | chain_ids[right[passed]])
        )
        if sum(map(len, edge_batches)) > 2 * len(order):
            roots = _find_chain_roots(len(order), edge_batches)
            non_roots = np.flatnonzero(roots != np.arange(len(order)))
            edge_batches = [non_roots << 32 | roots[non_roots]]
    return _clusters_to_stars(
        entries, order, _find_chain_roots(len(order), edge_batches)[chain_ids]
    )


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    bits = (tokens >> 32).astype(np.int64) & (64 * width - 1)
    counts = np.bincount(
        group_indices(sizes) * 64 * width + bits, minlength=len(sizes) * 64 * width
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64).reshape(-1, width)


def _find_chain_roots(n_chains: int, edge_batches: list[np.ndarray]) -> np.ndarray:
    edges = np.concatenate(edge_batches)
    return find_component_roots(n_chains, edges >> 32, edges & 0xFFFFFFFF)


def _clusters_to_stars(
    entries: np.ndarray, order: np.ndarray, cluster_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_non_singleton = np.bincount(cluster_ids)[cluster_ids] > 1
    members = entries.take(order[is_non_singleton])
    cluster_ids = cluster_ids[is_non_singleton]
    member_order = np.lexsort((members["line_no"], members["doc_id"], cluster_ids))
    members = members.take(member_order)
    cluster_ids = cluster_ids[member_order]
    hubs = members.take(np.searchsorted(cluster_ids, cluster_ids))
    is_leaf = (hubs["doc_id"] != members["doc_id"]) | (
        hubs["line_no"] != members["line_no"]
    )
    return hubs[is_leaf], members[is_leaf]
