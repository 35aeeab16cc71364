"""Verify star graphs of candidate edges using the exact Jaccard similarity of the full sets.

A star connects the first candidate in a group (the hub) to each of the others (the leaves), so n
candidates need n - 1 edges. A leaf that does not match the hub is compared with the other leaves,
so the star preserves the connectivity that an all-pairs comparison would find.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence

from creditloom.llm.blocks import (
    OpenMemberMarker,
    block_number,
    assign_tile,
    link_across_blocks,
)
from creditloom.llm.storage import store
from creditloom.llm.text_arrays import group_indices, run_starts

BLOCK_SETS = 256

# A set with more elements than this occupies multiple slots in its block.
_ELEMENTS_PER_PLACE = 1024
_MATRIX_COLUMNS = 2048

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a tile's row count and the (probe, target) indices of its similar rows, indexed in id order.
# Returns the pairs that the caller needs, at most one per row.
PairPruner = Callable[[int, np.ndarray, np.ndarray], Pairs]


def verify_candidate_stars(
    edges: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    prune_pairs: PairPruner,
    mark_open: OpenMemberMarker,
    block_size: int = BLOCK_SETS,
) -> DataFrame:
    """Return links (``id``, ``partner``) between similar members of each star.

    Members are similar if their Jaccard similarity is at least ``threshold_pct`` percent.
    ``edges`` has a ``hub`` and the ``id`` and set ``size`` of a leaf; ``sets`` has every ``id``
    with its ``elements``, sorted 64-bit values in a binary column.
    """
    link_schema = sets.select("id", col("id").alias("partner")).schema

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _find_tile_links(batch, threshold_pct, prune_pairs)

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tile_sets = tiles.select("tile", "id", "probe", "target").join(sets, "id")
        sorted_sets = tile_sets.repartition("tile").sortWithinPartitions(
            "tile", "id", "target"
        )
        return store(sorted_sets.mapInArrow(verify_partition, link_schema))

    load = least(ceil(col("size") / _ELEMENTS_PER_PLACE) / block_size, lit(1.0))
    leaves = store(
        edges.select(col("hub").alias("group"), "id", load.alias("load")).distinct()
    )
    stars = store(leaves.groupBy("group").agg(ceil(F.sum("load")).alias("blocks")))
    leaf_blocks = leaves.join(stars, "group").select(
        "group", "id", block_number("blocks").alias("block")
    )
    hubs = stars.select("group", "group", explode(sequence(lit(0), col("blocks") - 1)))
    links = verify_tiles(
        assign_tile(leaf_blocks.union(hubs), "block", probe=True, target=True)
    )

    split_stars = stars.filter("blocks > 1")
    if split_stars.isEmpty():
        return links
    return link_across_blocks(
        leaves.join(split_stars, "group", "semi"), links, verify_tiles, mark_open
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_starts(combined["tile"].to_numpy())[-1]
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending


def _find_tile_links(
    batch: pa.RecordBatch, threshold_pct: int, prune_pairs: PairPruner
) -> pa.RecordBatch:
    is_probe, is_target = (
        batch[role].to_numpy(zero_copy_only=False) for role in ("probe", "target")
    )
    elements = batch["elements"]
    member_rows, partner_rows = [], []
    for start, end in pairwise([*run_starts(batch["tile"].to_numpy()), len(batch)]):
        sets = elements.slice(start, end - start).to_pylist()
        if is_probe[start] and is_target[start]:
            pairs = _find_similar_in_star(sets, threshold_pct)
        else:
            role_indices = np.flatnonzero(is_probe[start:end]), np.flatnonzero(
                is_target[start:end]
            )
            pairs = _find_similar_pairs(sets, *role_indices, threshold_pct)
        members, partners = prune_pairs(end - start, *pairs)
        member_rows.append(start + members)
        partner_rows.append(start + partners)
    endpoints = [
        batch["id"].take(np.concatenate(side)) for side in (member_rows, partner_rows)
    ]
    return pa.record_batch(endpoints, ["id", "partner"])


def _find_similar_in_star(sets: Sequence[bytes], threshold_pct: int) -> Pairs:
    """Compare each set with the hub (the first set), then unmatched leaves with all leaves."""
    hub = np.frombuffer(sets[0], np.uint64)

    def matches_hub(packed: bytes) -> bool:
        leaf = np.frombuffer(packed, np.uint64)
        overlap = np.count_nonzero(
            hub.take(np.searchsorted(hub, leaf), mode="clip") == leaf
        )
        return 100 * overlap >= threshold_pct * (len(hub) + len(leaf) - overlap)

    is_match = np.array([packed == sets[0] or matches_hub(packed) for packed in sets])
    hub_matches = np.flatnonzero(is_match)
    if is_match.all() or len(sets) == 2:
        return hub_matches, np.zeros_like(hub_matches)
    probes, targets = _find_similar_pairs(
        sets, np.flatnonzero(~is_match), np.arange(1, len(sets)), threshold_pct
    )
    return np.append(hub_matches, probes), np.append(
        np.zeros_like(hub_matches), targets
    )


def _find_similar_pairs(
    sets: Sequence[bytes], probes: np.ndarray, targets: np.ndarray, threshold_pct: int
) -> Pairs:
    """Return the (probe, target) pairs that meet the Jaccard similarity threshold.

    Intersection sizes are products of a 0/1 incidence matrix of the elements in multiple sets.
    """
    sizes = np.array([len(packed) // 8 for packed in sets])
    elements = np.frombuffer(b"".join(sets), np.uint64)
    order = np.argsort(elements)
    frequencies = np.diff(run_starts(elements[order]), append=len(order))
    rows = group_indices(sizes)[order][np.repeat(frequencies > 1, frequencies)]
    columns = group_indices(frequencies[frequencies > 1])

    intersections = np.zeros((len(probes), len(targets)))
    for start, end in pairwise([*run_starts(columns // _MATRIX_COLUMNS), len(columns)]):
        local_columns = columns[start:end] - columns[start]
        matrix = np.zeros((len(sets), local_columns[-1] + 1), np.float32)
        matrix[rows[start:end], local_columns] = 1
        intersections += matrix[probes] @ matrix[targets].T
    unions = sizes[probes, None] + sizes[targets] - intersections
    left, right = np.nonzero(100 * intersections >= threshold_pct * unions)
    return probes[left], targets[right]
