import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from creditloom.llm.class_model import score_documents, train_class_model
from creditloom.llm.counting import (
    SPARSE_COUNTS_SCHEMA,
    count_keys,
    count_sparse_keys,
    sparse,
    unpack_integers,
)
from creditloom.llm.queries import language_model_scores
from creditloom.llm.word_classes import (
    Sharding,
    cluster_tokens,
    count_neighbours,
    exchange_gains,
    log_likelihood,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    generate_text,
    read_texts,
    with_dirty_data,
    words_of,
)

UNIGRAM_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def tokenize(text: str | None) -> list[str | None]:
    return [*words_of(ascii_lower(text)), None]


def unigram_scores(train_texts, rows) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(log10((count + 1) / smoothed_total) for count in token_counts)
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                base_score,
            )
        )
    return scores


def test_counts_are_exact_and_class_model_beats_unigram_on_held_out_texts(
    spark, data_dir
):
    texts = read_texts(data_dir)
    train_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    }
    report = language_model_scores(spark, data_dir).toArrow()
    expected = unigram_scores(train_texts.values(), texts.items())
    assert_same_rows(report.select(UNIGRAM_COLUMNS), expected)
    held_out_pdf = report.to_pandas().query("held_out")
    assert set(held_out_pdf["doc_id"]) == set(texts) - set(train_texts)
    assert set(held_out_pdf["train_tokens"]) == {
        sum(len(tokenize(t)) for t in train_texts.values())
    }
    assert held_out_pdf["base_score"].sum() < held_out_pdf["score"].sum() < 0


def test_model_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    word_groups = [
        [f"{prefix}{i}" for i in range(8)] for prefix in ("who", "does", "what")
    ]
    sentences = [
        " ".join(rng.choice(group) for group in word_groups * 3) for _ in range(200)
    ]
    model = train_class_model(
        make_documents_df(spark, sentences), n_classes=6, sweeps=8
    )
    smoothed_counts = model.pairs.sum(axis=0) + [1, *model.n_types[1:] + 1]
    assert 10 ** model.log_steps() @ smoothed_counts == pytest.approx(np.ones(6))
    eval_texts = [sentences[0], " ".join(reversed(sentences[0].split()))]
    forward, backward = sorted(
        score_documents(make_documents_df(spark, eval_texts), model).collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.perplexity < 10 and backward.perplexity > 100


def test_frequent_words_are_clustered_by_context(spark):
    """All words share a suffix, so only context distinguishes the two word classes."""
    sentences = [f"who{i}ing does{i}ing" for i in range(4500)]
    docs_df = make_documents_df(spark, [*sentences * 20, *["rarelying"] * 19])
    model = train_class_model(docs_df, n_classes=4, broadcast_words=50)
    reversed_sentences = [
        " ".join(reversed(sentence.split())) for sentence in sentences
    ]
    scored = sorted(
        score_documents(
            make_documents_df(spark, sentences + reversed_sentences), model
        ).collect()
    )
    forward_scores, backward_scores = np.reshape([row.score for row in scored], (2, -1))
    # The exchange algorithm is greedy, so a few words may remain in the extra class.
    assert (forward_scores > backward_scores + 1).mean() > 0.99
    assert len(model.classes) == 1 + 2048 + 9000 and model.n_types.sum() == 1 + 9000 + 1


def test_bigram_counts_are_exact_for_large_vocabulary(spark):
    sharding = Sharding(300_000)
    token_ids = np.random.default_rng(1).integers(1, sharding.n_units, 200)
    token_ids = np.append(token_ids, [299_999, 299_999, 0])
    neighbours_df = count_neighbours(
        spark.range(0, 3, 1, 3), lambda _: [token_ids], sharding
    )
    classes, bigram_counts = cluster_tokens(
        neighbours_df, sharding, n_classes=5, sweeps=1
    )
    expected = np.zeros((5, 5))
    np.add.at(expected, (np.roll(classes[token_ids], 1), classes[token_ids]), 3)
    assert (bigram_counts == expected).all() and neighbours_df.count() > 64


def test_exchange_gains_match_log_likelihood_deltas():
    token_ids = np.random.default_rng(1).integers(0, 9, 400)
    classes = np.arange(9) % 3

    def count_class_bigrams(token_zero_class: int) -> np.ndarray:
        class_sequence = np.append(token_zero_class, classes[1:])[token_ids]
        counts = np.zeros((4, 4))
        np.add.at(counts, (np.roll(class_sequence, 1), class_sequence), 1)
        return counts

    bigrams = count_class_bigrams(3)
    class_totals = bigrams.sum(axis=1)[:3]
    gains = exchange_gains(
        bigrams[:3, :3], class_totals, bigrams[3, :3], bigrams[:3, 3], bigrams[3, 3]
    )
    expected = np.array(
        [log_likelihood(count_class_bigrams(class_id)) for class_id in range(3)]
    )
    assert bigrams[3, 3] and gains - gains[0] == pytest.approx(expected - expected[0])


def test_scores_dirty_data_with_vocabulary_above_broadcast_limit(spark, many_tasks):
    train_texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000, vocabulary=3000)]
    model = train_class_model(
        make_documents_df(spark, train_texts), sweeps=1, broadcast_words=50
    )
    docs_df = with_dirty_data(
        make_documents_df(spark, [*train_texts, generate_text(2, 500, vocabulary=6000)])
    )
    scored = score_documents(docs_df, model).toArrow()
    expected = unigram_scores(train_texts, docs_df.select("doc_id", "text").collect())
    assert_same_rows(scored.select(UNIGRAM_COLUMNS), expected)
    assert all(-np.inf < score < 0 for score in scored["score"].to_pylist())


def test_handles_empty_input(spark):
    model = train_class_model(make_documents_df(spark, []), sweeps=1)
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    (row,) = score_documents(make_documents_df(spark, ["never seen"]), model).collect()
    assert row[1:4] == (3, 0, 0.0) and row.perplexity == pytest.approx(32)


def test_tree_aggregation_sums_counts_across_partitions(spark):
    def extract_keys(batches):
        return (batch["id"].to_numpy() ** 2 % 1000 for batch in batches)

    shards = count_keys(
        spark.range(0, 5000, 1, 9),
        extract_keys,
        8,
        sparse,
        SPARSE_COUNTS_SCHEMA,
        fan_in=2,
    ).collect()
    key_counts = [
        (256 * shard + key, count)
        for shard, deltas, counts in shards
        for key, count in zip(
            np.cumsum(unpack_integers(deltas)), unpack_integers(counts)
        )
    ]
    assert sorted(key_counts) == sorted(
        Counter(i**2 % 1000 for i in range(5000)).items()
    )


def test_tree_aggregation_sums_counts_for_wide_keys(spark):
    def extract_keys(batches):
        return (batch["id"].to_numpy() ** 2 % 1000 << 40 for batch in batches)

    shards = count_sparse_keys(
        spark.range(0, 5000, 1, 9), extract_keys, 48, fan_in=2
    ).collect()
    key_counts = [
        (shard << 48 | key, count)
        for shard, deltas, counts in shards
        for key, count in zip(
            np.cumsum(unpack_integers(deltas)), unpack_integers(counts)
        )
    ]
    assert sorted(key_counts) == sorted(
        Counter(i**2 % 1000 << 40 for i in range(5000)).items()
    )
