"""Exchange clustering (Kneser and Ney, 1993) of words into Brown classes.

Bigram counts stay on the executors, sharded by word. In each sweep, every shard reassigns some of
its words to the class that maximises the likelihood of the class bigram model. Only the class
assignments and the small class bigram matrix are transferred between the driver and executors.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.counting import count_sparse_keys, pack_integers, unpack_integers
from creditloom.llm.storage import store

_MIN_SHARDS = 64
_UNITS_PER_SHARD = 512

# Yields arrays of unit IDs in which every text is terminated by unit 0.
UnitReader = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


class Sharding(NamedTuple):
    """Round-robin sharding of *units*, the items to cluster, with IDs below ``n_units``.

    Unit 0 marks both the start and end of a text and is the only member of class 0. A bigram key
    packs, from high to low bits: the unit's shard, its index in the shard, side and neighbour ID.
    """

    n_units: int

    @property
    def n_shards(self) -> int:
        return max(_MIN_SHARDS, ceil(self.n_units / _UNITS_PER_SHARD))

    @property
    def unit_bits(self) -> int:
        return (self.n_units - 1).bit_length()

    @property
    def shard_bits(self) -> int:
        return ((self.n_units - 1) // self.n_shards).bit_length() + 1 + self.unit_bits

    def units_in(self, shard_id: int) -> np.ndarray:
        return np.arange(shard_id, self.n_units, self.n_shards)

    def keys(self, units: np.ndarray, side: int, neighbours: np.ndarray) -> np.ndarray:
        offsets, shard_ids = np.divmod(units.astype(np.int64), self.n_shards)
        return (
            shard_ids << self.shard_bits
            | (2 * offsets + side) << self.unit_bits
            | neighbours
        )


def count_neighbours(
    texts: DataFrame, read_units: UnitReader, sharding: Sharding
) -> DataFrame:
    """Count each unit's right (side 0) and left (side 1) neighbours."""

    def iter_bigram_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for units in read_units(batches):
            prev_units = np.roll(units, 1)
            yield sharding.keys(prev_units, 0, units)
            yield sharding.keys(units, 1, prev_units)

    shards = count_sparse_keys(texts, iter_bigram_keys, sharding.shard_bits)
    n_tasks = min(sharding.n_shards, texts.sparkSession.sparkContext.defaultParallelism)
    return store(shards.repartition(max(n_tasks, sharding.n_shards // _MIN_SHARDS)))


def cluster_tokens(
    neighbours: DataFrame,
    sharding: Sharding,
    n_classes: int,
    sweeps: int,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    Shards reassign their units independently and in parallel, so a sweep can lower the likelihood.
    Such a sweep is rolled back, and later sweeps sample fewer units.
    """
    rng = np.random.default_rng(seed)
    classes = np.zeros(sharding.n_units, np.min_scalar_type(n_classes))
    classes[1:] = 1 + np.arange(sharding.n_units - 1) % (n_classes - 1)
    bigrams = _count_class_bigrams(neighbours, sharding, classes, n_classes)
    sample_rate = 0.8
    for _ in range(sweeps):
        new_classes = _run_exchange_sweep(
            neighbours,
            sharding,
            classes,
            bigrams,
            rng.random(len(classes)) < sample_rate,
        )
        new_bigrams = _count_class_bigrams(neighbours, sharding, new_classes, n_classes)
        if log_likelihood(new_bigrams) >= log_likelihood(bigrams):
            classes, bigrams = new_classes, new_bigrams
        else:
            sample_rate /= 2
    return classes, bigrams


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def exchange_gains(
    bigrams: np.ndarray,
    unigrams: np.ndarray,
    right: np.ndarray,
    left: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain from adding an unassigned unit to each class.

    ``right`` and ``left`` count its neighbours by class; ``self_count`` is its self-bigram count.
    """
    baseline = _x_log_x(bigrams)
    diagonal = np.diag(bigrams)
    row_gains = _x_log_x(bigrams + right) - baseline
    col_gains = _x_log_x(bigrams + left[:, None]) - baseline
    off_diag_gains = (
        row_gains.sum(axis=1)
        + col_gains.sum(axis=0)
        - np.diag(row_gains)
        - np.diag(col_gains)
    )
    diag_gains = _x_log_x(diagonal + right + left + self_count) - np.diag(baseline)
    return (
        off_diag_gains
        + diag_gains
        - 2 * (_x_log_x(unigrams + right.sum() + self_count) - _x_log_x(unigrams))
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _shard_context_counts(
    shard: dict, sharding: Sharding, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return the shard's units, neighbour counts by side and class, and self-bigram counts."""
    keys = np.cumsum(unpack_integers(shard["gaps"]))
    counts = unpack_integers(shard["counts"])
    units = sharding.units_in(shard["shard"])
    unit_bits = sharding.unit_bits
    flat_indices = (keys >> unit_bits) * n_classes + classes[keys & (2**unit_bits - 1)]
    contexts = np.bincount(flat_indices, counts, len(units) * 2 * n_classes)
    self_keys = 2 * np.arange(len(units)) << unit_bits | units
    idx = np.searchsorted(keys, self_keys).clip(max=len(keys) - 1)
    return (
        units,
        contexts.reshape(-1, 2, n_classes),
        counts[idx] * (keys[idx] == self_keys),
    )


def _count_class_bigrams(
    neighbours: DataFrame, sharding: Sharding, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_classes, n_classes))
        for shard in _iter_shards(batches):
            units, contexts, _ = _shard_context_counts(
                shard, sharding, classes, n_classes
            )
            total += np.eye(n_classes)[classes[units]].T @ contexts[:, 0]
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_counts = neighbours.mapInArrow(count_partition, "total binary").collect()
    bigrams = sum(
        (np.frombuffer(row.total) for row in partial_counts), np.zeros(n_classes**2)
    )
    return bigrams.reshape(n_classes, n_classes)


def _run_exchange_sweep(
    neighbours: DataFrame,
    sharding: Sharding,
    classes: np.ndarray,
    bigrams: np.ndarray,
    sample_mask: np.ndarray,
) -> np.ndarray:
    def reassign_shard(shard: dict) -> np.ndarray:
        local_bigrams = bigrams.copy()
        unigrams = bigrams.sum(axis=1)
        units, contexts, self_counts = _shard_context_counts(
            shard, sharding, classes, len(bigrams)
        )
        local_classes = classes[units]

        def update_counts(class_id: int, sign: int) -> None:
            local_bigrams[class_id] += sign * right
            local_bigrams[:, class_id] += sign * left
            local_bigrams[class_id, class_id] += sign * self_count
            unigrams[class_id] += sign * (right.sum() + self_count)

        for row in np.flatnonzero(
            (units > 0) & sample_mask[units] & contexts[:, 0].any(axis=1)
        ):
            (right, left), self_count = contexts[row], self_counts[row]
            right[local_classes[row]] -= self_count
            left[local_classes[row]] -= self_count
            update_counts(local_classes[row], -1)
            local_classes[row] = (
                1
                + exchange_gains(local_bigrams, unigrams, right, left, self_count)[
                    1:
                ].argmax()
            )
            update_counts(local_classes[row], 1)
        return local_classes

    def reassign_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            yield pa.record_batch(
                {
                    "shard": [shard["shard"]],
                    "classes": [pack_integers(reassign_shard(shard))],
                }
            )

    new_classes = classes.copy()
    for shard_id, packed in neighbours.mapInArrow(
        reassign_partition, "shard long, classes binary"
    ).collect():
        new_classes[sharding.units_in(shard_id)] = unpack_integers(packed)
    return new_classes
