"""Distributed counting of fixed-range keys, for workloads with one key per word of the corpus.

One Spark row per key would cost more than all other word processing. Instead, each task
pre-aggregates its keys and emits the counts as packed arrays, one per shard of the key range. These
are merged by tree aggregation, so no task reads partial counts from more than a few dozen others,
regardless of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from creditloom.llm.text_arrays import run_starts

KEYS_PER_FLUSH = 4_000_000
SPARSE_COUNTS_SCHEMA = "gaps binary, counts binary"

KeyReader = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


def count_keys(
    df: DataFrame,
    extract_keys: KeyReader,
    shard_bits: int,
    summarise: Callable[[np.ndarray], dict],
    schema: str,
    fan_in: int = 64,
) -> DataFrame:
    """Count keys and return one row per non-empty ``shard`` of ``2**shard_bits`` keys.

    Keys must be below ``2**32``. ``summarise`` converts a shard's dense count array into the
    columns of ``schema``.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for keys in extract_keys(batches):
            buffer.append(keys.astype(np.uint32))
            if sum(map(len, buffer)) >= KEYS_PER_FLUSH:
                yield from _pack_shard_counts(np.concatenate(buffer), shard_bits)
                buffer = []
        if buffer:
            yield from _pack_shard_counts(np.concatenate(buffer), shard_bits)

    def make_merge_fn(finalise: Callable[[np.ndarray], dict]) -> Callable:
        def merge(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(2**shard_bits, np.int64)
            for batch in batches:
                for gaps, counts in zip(batch["gaps"], batch["counts"]):
                    totals[np.cumsum(unpack_integers(gaps.as_py()))] += unpack_integers(
                        counts.as_py()
                    )
            group_key = {"shard": key[0].as_py(), "part": key[1].as_py()}
            yield pa.RecordBatch.from_pylist([group_key | finalise(totals)])

        return merge

    def merge_counts(
        partials: DataFrame, finalise: Callable[[np.ndarray], dict], value_schema: str
    ) -> DataFrame:
        groups = partials.withColumn("part", expr(f"part div {fan_in}")).groupBy(
            "shard", "part"
        )
        return groups.applyInArrow(
            make_merge_fn(finalise), f"shard long, part long, {value_schema}"
        )

    shard_counts = df.mapInArrow(count_partition, f"shard long, {SPARSE_COUNTS_SCHEMA}")
    partials, n_parts = (
        shard_counts.withColumn("part", spark_partition_id()),
        df.rdd.getNumPartitions(),
    )
    while n_parts > fan_in:
        partials, n_parts = merge_counts(partials, sparse, SPARSE_COUNTS_SCHEMA), ceil(
            n_parts / fan_in
        )
    return merge_counts(partials.withColumn("part", lit(0)), summarise, schema).drop(
        "part"
    )


def count_sparse_keys(
    df: DataFrame, extract_keys: KeyReader, shard_bits: int, fan_in: int = 64
) -> DataFrame:
    """Return one ``SPARSE_COUNTS_SCHEMA`` row per non-empty ``shard`` of ``2**shard_bits`` keys.

    Keys must be below ``2**63``. Task memory scales with the keys present, not the key range.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for keys in extract_keys(batches):
            buffer.append(keys)
            if sum(map(len, buffer)) >= KEYS_PER_FLUSH:
                yield from _pack_shard_counts(
                    np.concatenate(buffer, dtype=np.int64), shard_bits
                )
                buffer = []
        if buffer:
            yield from _pack_shard_counts(
                np.concatenate(buffer, dtype=np.int64), shard_bits
            )

    def merge_counts(partials: DataFrame) -> DataFrame:
        groups = partials.withColumn("part", expr(f"part div {fan_in}")).groupBy(
            "shard", "part"
        )
        return groups.applyInArrow(
            _merge_sparse, f"shard long, part long, {SPARSE_COUNTS_SCHEMA}"
        )

    shard_counts = df.mapInArrow(count_partition, f"shard long, {SPARSE_COUNTS_SCHEMA}")
    partials, n_parts = (
        shard_counts.withColumn("part", spark_partition_id()),
        df.rdd.getNumPartitions(),
    )
    while n_parts > fan_in:
        partials, n_parts = merge_counts(partials), ceil(n_parts / fan_in)
    return merge_counts(partials.withColumn("part", lit(0))).drop("part")


def sparse(counts: np.ndarray) -> dict:
    """Convert a dense shard to ``SPARSE_COUNTS_SCHEMA``: delta-encoded keys and non-zero counts."""
    keys = np.flatnonzero(counts)
    return {
        "gaps": pack_integers(np.diff(keys, prepend=0)),
        "counts": pack_integers(counts[keys]),
    }


def pack_integers(values: np.ndarray) -> bytes:
    """Pack non-negative integers in the smallest dtype that fits, with a one-byte width header."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def unpack_integers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int64)


def _merge_sparse(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = counts = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate(
            [
                keys,
                *(np.cumsum(unpack_integers(gaps.as_py())) for gaps in batch["gaps"]),
            ]
        )
        counts = np.concatenate(
            [counts, *(unpack_integers(packed.as_py()) for packed in batch["counts"])]
        )
        order = keys.argsort(kind="stable")
        key_starts = run_starts(keys[order])
        keys = keys[order[key_starts]]
        counts = np.add.reduceat(counts[order], key_starts)
    group_key = {"shard": key[0].as_py(), "part": key[1].as_py()}
    totals = {
        "gaps": pack_integers(np.diff(keys, prepend=0)),
        "counts": pack_integers(counts),
    }
    yield pa.RecordBatch.from_pylist([group_key | totals])


def _pack_shard_counts(keys: np.ndarray, shard_bits: int) -> Iterator[pa.RecordBatch]:
    keys.sort()
    shards = []
    for start, end in pairwise([*run_starts(keys >> shard_bits), len(keys)]):
        local_keys = keys[start:end] & (2**shard_bits - 1)
        key_starts = run_starts(local_keys)
        shards.append(
            {
                "shard": int(keys[start] >> shard_bits),
                "gaps": pack_integers(np.diff(local_keys[key_starts], prepend=0)),
                "counts": pack_integers(np.diff(key_starts, append=len(local_keys))),
            }
        )
    if shards:
        yield pa.RecordBatch.from_pylist(shards)
