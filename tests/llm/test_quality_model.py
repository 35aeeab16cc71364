import shutil
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from creditloom.llm.quality_model import (
    N_STATISTICS,
    compute_document_statistics,
    fit_discriminant,
)
from creditloom.llm.queries import quality_scores
from creditloom.llm.text_statistics import PRIOR_RATES, compute_text_statistics
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_dirty_data,
    words_of,
)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores_df = quality_scores(spark, data_dir)
    labels_pdf = pd.read_parquet(Path(data_dir, "labels.parquet"))
    is_held_out = labels_pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    eval_pdf = scores_df.toPandas().merge(
        labels_pdf[is_held_out].dropna(subset="quality")
    )
    assert eval_pdf["held_out"].all()
    assert (eval_pdf["predicted"] == eval_pdf["quality"]).mean() > 0.95
    assert brute_force.auc(eval_pdf["quality"], eval_pdf["score"]) > 0.95

    labels_pdf.loc[is_held_out, "quality"] = 1 - labels_pdf["quality"]
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(Path(data_dir, "documents.parquet"), tmp_path)
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    labels = np.arange(300) % 3 > 0
    features = np.random.default_rng(1).normal(size=(300, N_STATISTICS)).cumsum(axis=1)
    features[labels] = 0.8 * features[labels] + 0.3
    table = pa.table({"statistics": features.tolist(), "label": labels.astype(int)})
    train_df = spark.createDataFrame(table)
    model = fit_discriminant(train_df, pooling=0.3, shrinkage=0.1)

    samples_by_class = features[~labels], features[labels]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 300
    )
    weights = []
    for samples in samples_by_class:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(np.diag(pooled_cov))
        deviations = features - samples.mean(axis=0)
        mahalanobis_sq = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        weights.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = [row[0] for row in train_df.select(model.score()).collect()]
    assert scores == pytest.approx(weights[1] / sum(weights), abs=1e-4)


def test_statistics_are_computed_per_document():
    texts = ["a b\na b\n\nA b", "b a", "", generate_text(1, 5000, vocabulary=40)]
    for text, row in zip(texts, compute_text_statistics(pa.array(texts))):
        words = words_of(text.lower())
        counts = dict(zip(PRIOR_RATES, row**2 * (len(words) + 20)))
        bigrams = list(zip(words, words[1:]))
        lines = [line for line in text.lower().split("\n") if line]
        expected = {
            "capitals_per_word": sum(map(str.isupper, text)),
            "top_word_share": max(Counter(words).values(), default=0),
            "repeated_pair_share": len(bigrams) - len(set(bigrams)),
            "repeated_lines_per_word": len(lines) - len(set(lines)),
        }
        for name, count in expected.items():
            assert counts[name] == pytest.approx(count + 20 * PRIOR_RATES[name])


@pytest.mark.parametrize("label", ["null", "1", "doc_id % 2", "doc_id"])
def test_scores_dirty_data_with_few_or_no_labels(spark, label):
    docs_df = with_dirty_data(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    )
    stats_df = compute_document_statistics(docs_df)
    model = fit_discriminant(stats_df.withColumn("label", expr(label).cast("int")))
    scores = [row[0] for row in stats_df.select(model.score()).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    assert label != "null" or set(scores) == {0.5}


def test_empty_input_returns_no_statistics(spark):
    assert compute_document_statistics(make_documents_df(spark, [])).isEmpty()
