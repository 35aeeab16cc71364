"""Test trained models against their optimality conditions and for accuracy on held-out loans."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from creditloom.features.master import MODEL_FEATURES
from creditloom.models import studies
from creditloom.models.logistic import ModelSpec, LogisticModel, fit_logistic
from creditloom.queries.models import link_method_comparison
from creditloom.sources.scratch import materialize
from tests import brute_force
from tests.builders import collect_by_key, make_features_df


@pytest.fixture(scope="module")
def matrix(portfolio):
    return materialize(portfolio.matrix)


@pytest.fixture(scope="module")
def loans(matrix) -> pd.DataFrame:
    return matrix.toPandas().set_index("loan_id")


@pytest.fixture(scope="module")
def grade_auc(loans) -> float:
    test_pdf = loans.query("split_name == 'test'")
    return brute_force.auc(test_pdf["default_flag"], test_pdf["grade_encoded"])


def predict(model: LogisticModel, pdf: pd.DataFrame) -> np.ndarray:
    intercept, weights = model.on_raw_scale()
    return np.exp(
        -np.logaddexp(0, -intercept - pdf[list(MODEL_FEATURES)].to_numpy() @ weights)
    )


def gradient(model: LogisticModel, train_pdf: pd.DataFrame) -> np.ndarray:
    """Return the gradient of the L2-regularised log loss, which is zero only at the optimum."""
    features = train_pdf[list(MODEL_FEATURES)]
    standardised = ((features - features.mean()) / features.std()).fillna(0).to_numpy()
    errors = predict(model, train_pdf) - train_pdf["default_flag"].to_numpy()
    return np.append(
        errors.mean(),
        errors @ standardised / len(train_pdf) + 0.01 * model.coefficients,
    )


def test_logistic_model_is_optimal_after_save_and_load(spark, matrix, loans, tmp_path):
    scored_pdf = studies.run_logistic_model(matrix, str(tmp_path)).toPandas()
    model = LogisticModel.load(spark, str(tmp_path))
    assert np.abs(gradient(model, loans.query("split_name == 'train'"))).max() < 1e-9
    assert set(scored_pdf["loan_id"]) == set(loans.query("split_name == 'test'").index)
    expected = predict(model, loans.loc[scored_pdf["loan_id"]])
    assert scored_pdf["default_probability"].to_numpy() == pytest.approx(
        expected, abs=1e-12
    )


def test_monotonic_constraints_hold_on_adversarial_data(
    spark, matrix, loans, grade_auc, tmp_path
):
    overrides = {"distress_duration_6m": -col("int_rate"), "open_acc": lit(7.1)}
    adversarial_df = matrix.withColumns(overrides)
    scored_pdf = studies.run_logistic_model(
        adversarial_df, str(tmp_path), monotone=True
    ).toPandas()
    for perturbed_col in studies.MONOTONE_FEATURES.values():
        assert (scored_pdf[perturbed_col] >= scored_pdf["default_probability"]).all()
    weights = dict(
        zip(MODEL_FEATURES, LogisticModel.load(spark, str(tmp_path)).coefficients)
    )
    assert weights["distress_duration_6m"] == weights["open_acc"] == 0
    assert (
        brute_force.auc(scored_pdf["default_flag"], scored_pdf["default_probability"])
        > grade_auc
    )


def test_fit_converges_on_linearly_separable_data(spark):
    train_df = make_features_df(spark, [{"dti": float(i) ** 4} for i in range(30)])
    train_df = train_df.withColumn("default_flag", (col("loan_id") >= 28).cast("int"))
    (model,) = fit_logistic(train_df, {"all": ModelSpec(lit(True))}).values()
    assert np.abs(gradient(model, train_df.toPandas())).max() < 1e-9


def test_each_quarter_is_scored_by_model_trained_on_earlier_loans(
    spark, matrix, loans, tmp_path
):
    quarters = collect_by_key(
        studies.replay_quarterly_retraining(matrix, str(tmp_path)), "quarter_start"
    )
    issue_quarter = (
        pd.to_datetime(loans["issue_date"]).dt.to_period("Q").dt.start_time.dt.date
    )
    assert set(quarters) == set(issue_quarter[loans["split_name"] == "test"])
    for start, row in quarters.items():
        model = LogisticModel.load(spark, str(tmp_path / start.isoformat()))
        train_pdf = loans[issue_quarter < start]
        test_pdf = loans[issue_quarter == start]
        assert np.abs(gradient(model, train_pdf)).max() < 1e-9
        scores = predict(model, test_pdf)
        labels = test_pdf["default_flag"]
        assert row[1:4] == (len(train_pdf), len(test_pdf), labels.sum())
        assert row.mean_probability == pytest.approx(scores.mean())
        assert row.auc_roc == pytest.approx(brute_force.auc(labels, scores))
        assert row.psi == pytest.approx(
            brute_force.psi(predict(model, train_pdf), scores)
        )


def test_quarter_without_training_data_has_null_metrics(matrix, tmp_path):
    first_quarter_df = matrix.where(
        col("issue_date").between(date(2016, 1, 1), date(2016, 3, 1))
    )
    (row,) = studies.replay_quarterly_retraining(
        first_quarter_df, str(tmp_path)
    ).collect()
    assert (row.train_loans, row.mean_probability, row.auc_roc, row.psi) == (
        0,
        None,
        None,
        None,
    )


def test_real_links_improve_auc_more_than_cohort_links(
    spark, data_dir, loans, grade_auc
):
    methods = collect_by_key(link_method_comparison(spark, data_dir), "link_method")
    split_sizes = loans["split_name"].value_counts()
    assert {name: row[1:4] for name, row in methods.items()} == {
        name: (feature_count, split_sizes["train"], split_sizes["test"])
        for name, feature_count in (
            ("real_link", 39),
            ("cohort_link", 39),
            ("loan_only", 15),
        )
    }
    assert methods["loan_only"].auc_gain == 0
    assert methods["real_link"].auc_gain > max(0, methods["cohort_link"].auc_gain)
    assert min(row.auc_roc for row in methods.values()) > grade_auc - 0.02
