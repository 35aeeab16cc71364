"""Mix sources to target weights using hash-threshold sampling.

Each source is repeated for as many full passes as fit in its target. The remainder is sampled from
the documents whose hash is at or below a threshold. The threshold is found with histograms, so
documents are never sorted or partitioned by source. Samples are nested: for a given seed, a larger
target selects a superset of what a smaller one selects.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from creditloom.llm.corpus import deduplicate_by_id, text_or_empty
from creditloom.llm.storage import store
from creditloom.llm.text_columns import word_count
from creditloom.operators.joins import broadcast_if_small
from creditloom.operators.ranking import with_positions

HASH_BITS = 63
BUCKET_BITS = 9

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin in code point order, null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_index = (col("position") % len(weights)).cast("int")
        weight = lit([float(w) for w in weights])[weight_index].alias("weight")
        ranked = with_positions(sources, [asc_nulls_last("source")])
        return ranked.select(*sources.columns, weight)

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    The budget, ``budget_share`` of the total word count, is split across sources by weight. Each
    target is capped at ``max_passes`` times the source's size, and the excess is redistributed by
    weight. Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``copies``. Documents are never split, so a source misses its target by at most
    half a document.

    Null is treated as its own source. Null and empty texts have size 0, long ones are not
    truncated, and sources without words or weight are not sampled. Rows with a null id are dropped,
    the rest are deduplicated by id, and other columns are ignored. The result is independent of row
    order and partitioning.
    """
    doc_sizes = deduplicate_by_id(_compute_document_sizes(docs, seed))
    return doc_sizes.join(
        _build_sampling_plan(doc_sizes, weighting, budget_share, max_passes), "key"
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def build_mixed_corpus(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document, with all its columns, by the copy count that ``mix_sources`` assigns.

    Rows are compared with their source's threshold map-side, so texts are shuffled only if there
    are too many sources to broadcast. Edge cases are handled as in ``mix_sources``.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.select(struct("*").alias("row"), _source_key(), _sampling_hash(seed))
    joined = rows.join(
        _build_sampling_plan(
            _compute_document_sizes(docs, seed), weighting, budget_share, max_passes
        ),
        "key",
    )
    return joined.select(inline(array_repeat("row", _copy_count())))


def _source_key() -> Column:
    """Return a null-safe join key for the ``source`` column."""
    return to_json(array(col("source").cast("string"))).alias("key")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS).alias(
        "hash"
    )


def _copy_count() -> Column:
    return (col("passes") + (col("hash") <= col("threshold")).cast("int")).cast("int")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = store(
        docs.select("doc_id", col("source").cast("string"), size, _sampling_hash(seed))
    )
    return doc_sizes.select("*", _source_key())


def _build_sampling_plan(
    doc_sizes: DataFrame, weighting: Weighting, budget_share: float, max_passes: int
) -> DataFrame:
    """Return the size, ``target``, full ``passes`` and hash ``threshold`` per source ``key``."""
    sources = store(
        doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(store(weighting(sources)), budget_share, max_passes)
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.select("key", "source_size", "target", passes.alias("passes"))
    return broadcast_if_small(_with_thresholds(doc_sizes, targets))


def _with_targets(
    sources: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight are increased until the capped targets use up the budget.
    """
    weight = col("weight")
    max_words = col("source_size") * max_passes
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            total_words * budget_share - (capped_words or 0)
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn(
        "target", least(weight * words_per_weight, max_words.cast("double"))
    )


def _with_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the inclusive hash ``threshold`` of each source's partial pass, or -1 if it has none.

    Each iteration subdivides one bucket per source, the one in which the budget runs out, until it
    holds a single document. That document is included if it brings the source closer to its target.
    """
    budget = col("target") - col("passes") * col("source_size")
    resolved = [
        targets.filter(budget <= 0).withColumn("threshold", lit(-1).cast("long"))
    ]
    pending = targets.filter(budget > 0).withColumns(
        {"budget": budget, "bucket": lit(0)}
    )
    for low_bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = store(_find_boundary_buckets(doc_sizes, pending, low_bits))
        is_resolved = (col("lowest") == col("highest")) | lit(low_bits == 0)
        threshold = col("lowest") - (2 * col("budget") < col("words")).cast("int")
        resolved.append(
            boundaries.filter(is_resolved).select(
                *targets.columns, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~is_resolved).select(
            *targets.columns, "budget", "bucket"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, low_bits: int
) -> DataFrame:
    """Return the sub-bucket in which each source's budget runs out, with the remaining budget."""
    group_cols = [name for name in pending.columns if name != "bucket"]
    histogram = (
        doc_sizes.withColumn("bucket", shiftright("hash", low_bits + BUCKET_BITS))
        .join(broadcast_if_small(pending), ["key", "bucket"])
        .groupBy(*group_cols, shiftright("hash", low_bits).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
    )
    bucket_window = Window.partitionBy("key").orderBy("bucket")
    preceding_words = F.sum("words").over(bucket_window) - col("words")
    return histogram.withColumn("budget", col("budget") - preceding_words).filter(
        (col("budget") > 0) & (col("budget") <= col("words"))
    )
