"""Bin packing for one shard: best-fit decreasing, followed by a swap-based local search.

Each swap transfers tokens from an emptier bin to one that ends up fuller, increasing the sum of
squared bin loads. This concentrates free space in a few bins until they are empty.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations
from math import ceil

import numpy as np

Bins = list[list[int]]


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit = bisect_left(open_bins, (lengths[item], 0))
        if best_fit == len(open_bins):
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_id = open_bins.pop(best_fit)
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


def improve_packing(bins: Bins, lengths: Sequence[int], capacity: int) -> Bins:
    """Swap items until no swap improves the packing or the bin count reaches its lower bound."""
    bins = [list(items) for items in bins]
    min_bins = ceil(sum(lengths) / capacity)
    while len(bins) > min_bins:
        underfull = [
            items for items in bins if sum(lengths[item] for item in items) < capacity
        ]
        if not _SwapIndex(underfull, lengths, capacity).sweep():
            break
        bins = [items for items in bins if items]
    return bins


class _SwapIndex:
    """Index of underfull bins by their offers: total lengths of subsets of at most two items."""

    def __init__(self, bins: Bins, lengths: Sequence[int], capacity: int):
        self.bins = bins
        self.lengths = lengths
        self.capacity = capacity
        self.rooms = np.zeros(len(bins), np.int64)
        self.offers: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        # room_by_offer[total, bin] is the bin's free space if it can swap out that total, else 0.
        self.room_by_offer = np.zeros(
            (capacity + 1, len(bins)), np.min_scalar_type(capacity)
        )
        self.most_room = np.zeros(capacity + 1, np.int64)
        for bin_id in range(len(bins)):
            self._index(bin_id)

    def sweep(self) -> bool:
        """Apply improving swaps to each bin, emptiest first. Return whether any item moved."""
        moved = False
        for source in np.argsort(-self.rooms, kind="stable"):
            while self.rooms[source] and self._shed(source):
                moved = True
        return moved

    def _shed(self, source: int) -> bool:
        """Try one improving move or swap of up to two items each way, largest offer first."""
        for out_size in sorted(self.offers[source], reverse=True):
            in_sizes = np.flatnonzero(
                np.arange(out_size) + self.most_room[:out_size] >= out_size
            )
            if not len(in_sizes):
                continue
            free_space = self.room_by_offer[in_sizes]
            self.most_room[in_sizes] = free_space.max(axis=1)
            size_indices, targets = np.nonzero(
                free_space >= (out_size - in_sizes)[:, None].astype(free_space.dtype)
            )
            deltas = out_size - in_sizes[size_indices]
            gains = (
                deltas
                * (deltas + self.rooms[source] - self.rooms[targets])
                * (targets != source)
            )
            if gains.max(initial=0) > 0:
                best = gains.argmax()
                self._swap(
                    source, out_size, targets[best], in_sizes[size_indices[best]]
                )
                return True
        return False

    def _swap(self, source: int, out_size: int, target: int, in_size: int) -> None:
        outgoing = self.offers[source][out_size]
        incoming = self.offers[target][in_size]
        for bin_id, removed, added in (
            (source, outgoing, incoming),
            (target, incoming, outgoing),
        ):
            self.bins[bin_id][:] = [
                *(item for item in self.bins[bin_id] if item not in removed),
                *added,
            ]
            self._index(bin_id)

    def _index(self, bin_id: int) -> None:
        self.room_by_offer[list(self.offers[bin_id]), bin_id] = 0
        items = sorted(self.bins[bin_id], key=self.lengths.__getitem__)
        sizes = [self.lengths[item] for item in items]
        free_space = self.capacity - sum(sizes) if items else 0
        # Two items of each length are enough to produce every possible offer total.
        candidates = [
            item for i, item in enumerate(items) if i < 2 or sizes[i] != sizes[i - 2]
        ]
        offers = {
            sum(self.lengths[item] for item in subset): subset
            for size in (2, 1, 0)
            for subset in combinations(candidates, size)
        }
        self.rooms[bin_id], self.offers[bin_id] = free_space, offers
        self.room_by_offer[list(offers), bin_id] = free_space
        np.maximum.at(self.most_room, list(offers), free_space)
