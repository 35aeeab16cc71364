"""Model experiments: alternative model families, quarterly retraining and ledger linkage lift."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, trunc, when

from creditloom.errors import ModelError
from creditloom.features.master import LOAN_FEATURES, SPLITS, in_split
from creditloom.models.logistic import (
    ModelSpec,
    LogisticModel,
    fit_logistic,
    score_with_models,
)
from creditloom.operators.stability import population_stability_index
from creditloom.risk.evaluation import separation
from creditloom.session import run_concurrently
from creditloom.settings import LAST_TRAIN_YEAR
from creditloom.sources.files import join_path
from creditloom.sources.schemas import create_literal_df
from creditloom.sources.scratch import materialize

# Maps each feature with a non-decreasing risk constraint to the column for its score at value + 1.
MONOTONE_FEATURES = {
    "distress_duration_6m": "more_distress_probability",
    "withdrawal_deposit_ratio": "more_withdrawal_probability",
}

_QUARTER_COUNTS_SCHEMA = {
    "quarter_start": "date",
    **dict.fromkeys(("train_loans", "test_loans", "test_defaults"), "bigint"),
}


def run_logistic_model(
    features_df: DataFrame, out_dir: str, monotone: bool = False
) -> DataFrame:
    """Train and save a logistic model, then reload it and score the test loans.

    A ``monotone`` model also scores each loan with each constrained feature increased by 1 in turn.
    """
    spark = features_df.sparkSession
    constraints = MONOTONE_FEATURES if monotone else {}
    spec = ModelSpec(in_split("train"), rising_in=constraints)
    _fit_all(features_df, {"model": spec})["model"].save(spark, out_dir)
    model = LogisticModel.load(spark, out_dir)
    return features_df.filter(in_split("test")).select(
        "loan_id",
        "default_flag",
        model.probability().alias("default_probability"),
        *(
            model.probability({feature: 1}).alias(name)
            for feature, name in constraints.items()
        ),
    )


def replay_quarterly_retraining(features_df: DataFrame, out_dir: str) -> DataFrame:
    """Run a walk-forward backtest: evaluate each test quarter after training on all earlier loans.

    Each model is saved in a subdirectory named after its quarter's start date. A quarter whose
    training data lacks either label class has no model and null metrics.
    """
    spark = features_df.sparkSession
    issue_quarter = trunc("issue_date", "quarter")
    quarters = (
        features_df.groupBy(issue_quarter)
        .agg(count("*"), F.sum("default_flag"))
        .collect()
    )
    quarter_counts, n_prior_loans = [], 0
    for start, n_loans, n_defaults in sorted(quarters):
        if start.year > LAST_TRAIN_YEAR:
            quarter_counts.append((start, n_prior_loans, n_loans, n_defaults))
        n_prior_loans += n_loans

    specs = {
        start.isoformat(): ModelSpec(col("issue_date") < start)
        for start, *_ in quarter_counts
    }
    models = fit_logistic(features_df, specs)
    scored_df = materialize(
        score_with_models(features_df.withColumn("issued", issue_quarter), models)
        .withColumn("quarter_start", col("model").cast("date"))
        .filter(col("issued") <= col("quarter_start"))
        .withColumn("tested", when(col("issued") == col("quarter_start"), True))
        .select("quarter_start", "tested", "score", "default_flag")
    )
    test_df = scored_df.filter("tested")
    metrics_df, drift_df, *_ = run_concurrently(
        spark,
        lambda: separation(test_df, "quarter_start"),
        lambda: population_stability_index(
            scored_df, "quarter_start", "score", "tested"
        ),
        *(
            partial(model.save, spark, join_path(out_dir, name))
            for name, model in models.items()
        ),
    )
    mean_scores_df = test_df.groupBy("quarter_start").agg(
        avg("score").alias("mean_probability")
    )
    return (
        create_literal_df(spark, quarter_counts, _QUARTER_COUNTS_SCHEMA)
        .join(mean_scores_df, "quarter_start", "left")
        .join(metrics_df.select("quarter_start", "auc_roc"), "quarter_start", "left")
        .join(drift_df.select("quarter_start", "psi"), "quarter_start", "left")
    )


def compare_link_methods(linked_df: DataFrame, paired_df: DataFrame) -> DataFrame:
    """Compare logistic models using directly linked, cohort-paired and no behavioural features.

    Both inputs must contain the same loans. ``auc_gain`` is each method's AUC improvement over the
    baseline that uses only loan features.
    """
    is_paired = col("is_paired")
    combined_df = linked_df.withColumn("is_paired", lit(False)).unionByName(
        paired_df.withColumn("is_paired", lit(True))
    )
    specs = {
        "real_link": ModelSpec(in_split("train") & ~is_paired),
        "cohort_link": ModelSpec(in_split("train") & is_paired),
        "loan_only": ModelSpec(in_split("train") & ~is_paired, LOAN_FEATURES),
    }
    scored_df = score_with_models(
        combined_df.filter(in_split("test")), _fit_all(combined_df, specs)
    )
    eval_df = scored_df.filter(is_paired == (col("model") == "cohort_link"))
    metrics_df = materialize(separation(eval_df, "model"))

    feature_counts = [(name, len(spec.features)) for name, spec in specs.items()]
    split_counts = linked_df.agg(
        struct(*(count_if(in_split(s)).alias(s) for s in SPLITS))
    ).scalar()
    baseline_auc = (
        metrics_df.filter(col("model") == "loan_only").select("auc_roc").scalar()
    )
    return (
        create_literal_df(
            linked_df.sparkSession,
            feature_counts,
            {"model": "string", "feature_count": "int"},
        )
        .join(metrics_df, "model", "left")
        .select(
            col("model").alias("link_method"),
            "feature_count",
            split_counts["train"].alias("train_loans"),
            split_counts["test"].alias("test_loans"),
            "auc_roc",
            "ks_stat",
            (col("auc_roc") - baseline_auc).alias("auc_gain"),
        )
    )


def _fit_all(
    features_df: DataFrame, specs: Mapping[str, ModelSpec]
) -> dict[str, LogisticModel]:
    models = fit_logistic(features_df, specs)
    if len(models) < len(specs):
        raise ModelError(
            "training needs both defaulted and repaid loans among the train rows"
        )
    return models
