"""A Brown class bigram language model, for scoring documents by perplexity.

P(word | previous word) = P(class | previous class) * P(word | class), both additively smoothed.
The vocabulary table holds a count for every training word and grows with the corpus. The most
frequent words are also broadcast, so only rare words need a join, which avoids skew from hot keys.

Every word that occurs at least ``min_unit_count`` times is its own clustering unit, with no limit
on the number of such words. Rarer words have too little context to be clustered individually, so
they share one unit per suffix bucket; this also gives out-of-vocabulary words a class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from creditloom.llm.corpus import text_or_empty
from creditloom.llm.storage import store
from creditloom.llm.text_arrays import (
    TokenizedTexts,
    group_indices,
    split_words,
    iter_text_chunks,
)
from creditloom.llm.word_classes import Sharding, cluster_tokens, count_neighbours

BROADCAST_WORDS = 2**18

_N_SUFFIX_UNITS = 2048
_FIRST_WORD_UNIT = _N_SUFFIX_UNITS + 1
_WORDS_PER_FLUSH = 1_000_000


class _Lexicon(NamedTuple):
    """Lookup table of frequent words. ``counts`` and ``units`` end in a sentinel 0 for misses."""

    words: pd.Index
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return word counts (0 if not found) and unit ids, with end unit 0 after each text."""
        indices = self.words.get_indexer(words.hashes.view(np.int64))
        units = np.where(
            self.units[indices] > 0, self.units[indices], _compute_suffix_units(words)
        )
        return self.counts[indices], np.insert(units, words.bounds[1:], 0)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``pairs`` counts class bigrams and ``n_types`` distinct tokens per class."""

    vocabulary: DataFrame
    lexicon: Broadcast
    classes: np.ndarray
    pairs: np.ndarray
    n_types: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.pairs.sum())

    def log_steps(self) -> np.ndarray:
        """Return log10 of P(class | previous class) divided by the denominator of P(word | class).

        Every class except the end-token class reserves one count for out-of-vocabulary words.
        """
        class_counts = self.pairs.sum(axis=0)
        n_classes = len(self.pairs)
        priors = (class_counts + 1) / (class_counts.sum() + n_classes)
        transitions = (self.pairs + n_classes * priors) / (
            class_counts[:, None] + n_classes
        )
        n_outcomes = np.append(1, self.n_types[1:] + 1)
        return np.log10(transitions / (class_counts + n_outcomes))


def train_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    sweeps: int = 6,
    min_unit_count: int = 20,
    broadcast_words: int = BROADCAST_WORDS,
) -> ClassModel:
    """Train a model on the full ``text`` of every row, tokenized as words plus one end token.

    All words that meet ``min_unit_count`` are broadcast. If there are fewer than
    ``broadcast_words``, the next most frequent words are added up to that size, which does not
    affect results. Empty input gives a model in which all classes are equally likely.
    """
    texts = docs.select(text_or_empty())
    vocabulary = store(_build_vocabulary(texts))
    has_unit = col("count") >= min_unit_count
    word_counts = vocabulary.select("word", "count")
    top_words = word_counts.where(has_unit).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    n_word_units = len(top_words)
    if n_word_units < broadcast_words:
        rare_words = word_counts.where(~has_unit).orderBy(desc("count"), "word")
        top_words = pa.concat_tables(
            [top_words, rare_words.limit(broadcast_words - n_word_units).toArrow()]
        )
    words, counts = (column.to_numpy() for column in top_words.columns)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast((words, counts, n_word_units))

    def extract_units(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            lexicon.look_up(tokens)[1]
            for _, tokens, lexicon in _tokenize_batches(batches, lexicon_bc)
        )

    sharding = Sharding(_FIRST_WORD_UNIT + n_word_units)
    neighbours = count_neighbours(texts, extract_units, sharding)
    classes, bigram_counts = cluster_tokens(neighbours, sharding, n_classes, sweeps)
    types_per_unit = np.zeros(sharding.n_units, np.int64)
    for suffix_unit, n_words in (
        vocabulary.where(~has_unit).groupBy("ending").count().collect()
    ):
        types_per_unit[suffix_unit] = n_words
    types_per_unit[_FIRST_WORD_UNIT:] = 1
    types_per_unit[0] = bigram_counts.any()
    n_types = np.bincount(classes, types_per_unit, n_classes)
    return ClassModel(vocabulary, lexicon_bc, classes, bigram_counts, n_types)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    same under an add-one unigram model of the same training data. Every input row is scored,
    including duplicates and rows with a null id. A null or empty text consists of only the end
    token. Other columns are ignored.
    """
    lexicon_bc = model.lexicon
    classes = model.classes
    log_steps = model.log_steps()
    n_end_tokens = model.pairs[0].sum()

    def score_frequent_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, words, lexicon in _tokenize_batches(batches, lexicon_bc):
            counts, units = lexicon.look_up(words)
            class_ids = classes[units]
            doc_indices = group_indices(words.counts)
            n_rare = np.bincount(doc_indices[counts == 0], minlength=len(chunk))
            rare_hashes = words.hashes[counts == 0].view(np.int64)
            log_counts = np.bincount(doc_indices, np.log10(counts + 1), len(chunk))
            transition_scores = log_steps[np.roll(class_ids, 1), class_ids]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts - n_rare + (n_end_tokens > 0),
                    "log_counts": log_counts + np.log10(n_end_tokens + 1),
                    "log_steps": np.bincount(
                        group_indices(words.counts + 1), transition_scores
                    ),
                    "rare": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(n_rare)), rare_hashes
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double, "
        "rare array<long>"
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    scored = texts.mapInArrow(score_frequent_words, schema)
    scored = store(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_scores = store(
        scored.select("row", explode("rare").alias("word"))
        .join(model.vocabulary.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_denominator = float(np.log10(model.n_tokens + model.n_types.sum() + 1))
    score = log_counts + col("log_steps")
    return scored.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_denominator).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], lexicon_bc: Broadcast
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, _Lexicon]]:
    words, counts, n_word_units = lexicon_bc.value
    units = np.zeros(len(words) + 1, np.int64)
    units[:n_word_units] = _FIRST_WORD_UNIT + np.arange(n_word_units)
    lexicon = _Lexicon(pd.Index(words), np.append(counts, 0), units)
    return (
        (chunk, split_words(chunk["text"]), lexicon)
        for chunk in iter_text_chunks(batches)
    )


def _compute_suffix_units(words: TokenizedTexts) -> np.ndarray:
    """Hash the last three bytes of each word to a 1-based suffix unit id."""
    suffixes = np.zeros(len(words.ends), np.uint32)
    for offset in (1, 2, 3):
        suffixes = (
            suffixes << 8 | words.data[np.maximum(words.ends - offset, words.starts)]
        )
    return (
        suffixes * np.uint32(0x9E3779B1) // (2**32 // _N_SUFFIX_UNITS) + 1
    ).astype(np.int32)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each distinct word's hash (``word``), suffix unit (``ending``) and ``count``."""

    def merge_counts(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partials).group_by(
            ["word", "ending"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            columns = (
                words.hashes.view(np.int64),
                _compute_suffix_units(words),
                np.ones_like(words.ends),
            )
            buffer += merge_counts(
                [pa.record_batch(list(columns), ["word", "ending", "count"])]
            )
            if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partials = texts.mapInArrow(count_partition, "word long, ending int, count long")
    return (
        partials.groupBy("word")
        .agg(F.min("ending"), F.sum("count"))
        .toDF(*partials.columns)
    )
