"""Exact top-k inner product search using vector-approximation files (VA-files).

Vectors and queries are hash-partitioned into blocks of bounded size. Each vector block is indexed
once, each query block searches every index, and the per-block results are merged.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.approximation_file import ApproximationFile
from creditloom.llm.corpus import deduplicate_by_id
from creditloom.llm.storage import store
from creditloom.llm.text_arrays import group_indices, positions_in_group

_QUERIES_PER_SCAN = 128
_TILES_PER_TASK = 4
# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_NORM = 9e18


def quantize_vector(vector: Column, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``.

    The result is null if a component is null or not finite, or so large that scores would
    overflow.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    bits: int = 5,
    block_vectors: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top k: ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``, as produced by ``quantize_vector``. A
    query never matches the vector with the same id, and ties are broken by the smaller id. If a
    query has fewer than k candidates, all of them are returned.

    Rows with a null id, vector or component are dropped, rows are deduplicated by id, and other
    columns are ignored. Shorter vectors are zero-padded.
    """

    def build_index(ids: np.ndarray, matrix: np.ndarray) -> dict:
        return vars(ApproximationFile.build(ids, matrix, bits))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, query_block in zip(batch["file"], batch["queries"]):
                yield from _search_query_batches(
                    ApproximationFile(**_deserialize_arrays(file)),
                    **_deserialize_arrays(query_block),
                    k=k
                )

    indexes, n_indexes = _build_blocks(vectors, block_vectors, build_index)
    query_blocks, n_query_blocks = _build_blocks(
        queries, block_queries, lambda ids, rows: {"ids": ids, "rows": rows}
    )
    indexes = indexes.toDF("row", "file").withColumn(
        "column", _explode_block_ids(n_query_blocks)
    )
    query_blocks = query_blocks.toDF("column", "queries").withColumn(
        "row", _explode_block_ids(n_indexes)
    )
    # Repartition explicitly: tiles are small but compute-heavy, and Spark sizes tasks by bytes.
    n_tasks = ceil(n_indexes * n_query_blocks / _TILES_PER_TASK)
    indexes, query_blocks = (
        df.repartition(n_tasks, "row", "column") for df in (indexes, query_blocks)
    )
    tiles = indexes.join(query_blocks.hint("merge"), ["row", "column"]).select(
        "file", "queries"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiles.mapInArrow(search_partition, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1).cast("long")))


def _build_blocks(
    rows: DataFrame,
    block_size: int,
    build_arrays: Callable[[np.ndarray, np.ndarray], dict],
) -> tuple[DataFrame, int]:
    """Hash-partition vectors into blocks and return one row per block, plus the block count.

    Each row holds the serialized output of ``build_arrays`` for the block's ids and vectors.
    """

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        vectors = block["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy()
        min_dtype = np.min_scalar_type(-1 - np.abs(components).max(initial=0))
        matrix = np.zeros((len(block), lengths.max()), min_dtype)
        matrix[group_indices(lengths), positions_in_group(lengths)] = components
        buffer = io.BytesIO()
        np.savez(buffer, **build_arrays(block["vec_id"].to_numpy(), matrix))
        return pa.table({"block": block["block"][:1], "arrays": [buffer.getvalue()]})

    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    non_null = store(typed).filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = deduplicate_by_id(non_null, "vec_id")
    n_blocks = max(1, ceil(deduplicated.count() / block_size))
    bucketed = deduplicated.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
    return (
        bucketed.groupBy("block").applyInArrow(
            serialize_block, "block long, arrays binary"
        ),
        n_blocks,
    )


def _deserialize_arrays(serialized: pa.Scalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(serialized.as_py())))


def _search_query_batches(
    file: ApproximationFile, ids: np.ndarray, rows: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    corners = file.corners()
    n_dimensions = file.vectors.shape[1]
    rows = np.pad(rows.astype(np.int64), ((0, 0), (0, n_dimensions)))[:, :n_dimensions]
    for start in range(0, len(ids), _QUERIES_PER_SCAN):
        batch_slice = slice(start, start + _QUERIES_PER_SCAN)
        *result_columns, _ = file.search(
            corners, ids[batch_slice], rows[batch_slice], k
        )
        yield pa.record_batch(result_columns, ["query_id", "vec_id", "score"])
