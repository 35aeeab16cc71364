"""Blocked pairwise comparison of groups too large for one task, without missing any pairs.

Members are rows with a ``group``, an ``id`` and a ``load`` (the fraction of a block they occupy).
They are matched in *tiles*, in which each ``probe`` row is compared with each ``target`` row.
Comparing within blocks resolves most of a group of duplicates at linear cost. Only members that
remain open (unresolved) are compared across blocks.
"""

from collections.abc import Callable
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from creditloom.llm.storage import store

# Builds links (``id``, ``partner``) from rows with ``tile``, ``probe`` and ``target``.
TileMatcher = Callable[[DataFrame], DataFrame]
# Takes members and the current links, and adds an ``open`` flag marking unresolved members.
OpenMemberMarker = Callable[[DataFrame, DataFrame], DataFrame]


def block_number(block_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("id", lit(seed)), col(block_count_col))


def assign_tile(
    df: DataFrame, *tile_keys: Column | str, probe: bool, target: bool
) -> DataFrame:
    roles = {"probe": lit(probe), "target": lit(target)}
    return df.withColumns({"tile": xxhash64("group", *tile_keys), **roles})


def link_across_blocks(
    members: DataFrame,
    links: DataFrame,
    match_tiles: TileMatcher,
    mark_open: OpenMemberMarker,
) -> DataFrame:
    """Add cross-block links to the existing within-block ``links``.

    Open members are rehashed into blocks of their own as long as each round halves the maximum
    open block count. Any that remain are compared with every member of their group.
    """
    prev_max_open_blocks = inf
    for seed in count(1):
        flagged = store(mark_open(members, links))
        block_counts = store(
            flagged.groupBy("group")
            .agg(
                ceil(F.sum("load")).alias("blocks"),
                ceil(F.sum(when(col("open"), col("load")))).alias("open_blocks"),
            )
            .filter("open_blocks > 0")
        )
        (max_open_blocks,) = block_counts.agg(F.max("open_blocks")).first()
        if max_open_blocks is None:
            return links
        candidates = flagged.join(block_counts, "group")
        if max_open_blocks == 1 or 2 * max_open_blocks > prev_max_open_blocks:
            return links.union(match_tiles(_build_open_member_tiles(candidates)))
        open_members = candidates.filter("open")
        block_id = block_number("open_blocks", seed)
        links = links.union(
            match_tiles(assign_tile(open_members, block_id, probe=True, target=True))
        )
        prev_max_open_blocks = max_open_blocks


def _build_open_member_tiles(members: DataFrame) -> DataFrame:
    def replicate(df: DataFrame, block_count_col: str) -> DataFrame:
        return df.withColumn(
            "other", explode(sequence(lit(0), col(block_count_col) - 1))
        )

    probes = replicate(members.filter("open"), "blocks")
    targets = replicate(members, "open_blocks")
    return assign_tile(
        probes, block_number("open_blocks"), "other", probe=True, target=False
    ).union(
        assign_tile(targets, "other", block_number("blocks"), probe=False, target=True)
    )
