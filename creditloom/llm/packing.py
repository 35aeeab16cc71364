"""Bin-pack document pieces into as few fixed-length sequences as possible, without splitting them.

Short pieces are ranked by length and assigned to shards round-robin. Every shard then has the same
length distribution as the corpus, so packing shards independently wastes about one sequence each.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from creditloom.errors import InputError
from creditloom.llm.bin_search import pack_best_fit, improve_packing
from creditloom.llm.storage import store
from creditloom.operators.ranking import with_positions

SHARD_PIECES = 8192


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``; a sequence is filled contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other
    columns, such as the token ids, are passed through; the two new ones overwrite any of the same
    name. Every row is packed, including duplicates and rows with a null id. Ties are broken by id,
    so the result is independent of partitioning.
    """
    row_cols = struct("*").alias("columns"), monotonically_increasing_id().alias("row")
    stored = store(pieces.drop("sequence_id", "offset").select(*row_cols))
    sort_keys = stored.select(
        "row", "columns.length", "columns.doc_id", "columns.piece"
    )
    ranked = with_positions(
        sort_keys.withColumn("is_full", col("length").eqNullSafe(capacity)),
        order=["length", "doc_id", "piece", "row"],
        group=["is_full"],
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("position")
        lengths = shard["length"].to_pylist()
        if not all(length and 0 < length < capacity for length in lengths):
            raise InputError(f"a piece must have 1 to {capacity} tokens")
        first_pieces, offsets = np.zeros((2, len(lengths)), np.int64)
        for sequence in improve_packing(
            pack_best_fit(lengths, capacity), lengths, capacity
        ):
            offset = 0
            for piece in sequence:
                first_pieces[piece], offsets[piece] = sequence[0], offset
                offset += lengths[piece]
        first_positions = shard["position"].to_numpy()[first_pieces]
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": 2 * first_positions + 1,
                "offset": offsets,
            }
        )

    full_assignments = ranked.filter("is_full").select(
        "row", 2 * col("position"), lit(0)
    )
    shard_id = col("position") % ceil(col("group_size") / shard_pieces)
    short_assignments = (
        ranked.filter("not is_full")
        .select(shard_id.alias("shard"), "row", "position", "length")
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return stored.join(short_assignments.union(full_assignments), "row").select(
        "columns.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )
