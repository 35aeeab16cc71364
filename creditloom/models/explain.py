"""Feature attributions, reason codes and feature importance for tree models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    when,
)

from creditloom.features.master import MODEL_FEATURES
from creditloom.functions.numbers import zero_if_null
from creditloom.models.batches import feature_array, feature_names
from creditloom.models.shapley import base_value, compute_shapley_values
from creditloom.models.trees import Forest
from creditloom.sources.outputs import OutputDataset

NUM_LOAN_REASONS = 3

REASON_CODES = OutputDataset(
    "reason_codes",
    {
        "loan_id": "bigint",
        **{
            f"reason_{rank}_{suffix}": dtype
            for rank in range(1, NUM_LOAN_REASONS + 1)
            for suffix, dtype in (("feature", "string"), ("contribution", "double"))
        },
    },
    "csv",
)

FEATURE_IMPORTANCE = OutputDataset(
    "feature_importance",
    {
        "feature": "string",
        "shapley_importance": "double",
        "shapley_rank": "int",
        "split_count": "bigint",
        "gain_importance": "double",
        "gain_rank": "int",
    },
    "csv",
)


def with_contributions(df: DataFrame, forest: Forest) -> DataFrame:
    """Add the ``contributions`` and ``strongest`` array columns that all explanations require."""
    explained_df = df.withColumn("_explanation", compute_shapley_values(forest))
    return explained_df.select("*", "_explanation.*").drop("_explanation")


def explode_attributions(explained_df: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per loan and feature. Contributions and the base value sum to the log odds."""
    return explained_df.select(
        "loan_id",
        inline(_zip_with_feature_names("contributions", "contribution")),
        lit(base_value(forest)).alias("base_value"),
    )


def top_feature_names(top_n: int) -> list[Column]:
    """Return columns naming each row's ``top_n`` features by absolute contribution."""
    return [get(feature_names(), col("strongest")[rank]) for rank in range(top_n)]


def loan_reason_codes(explained_df: DataFrame) -> DataFrame:
    """Return one row per loan with its top three features and their signed contributions."""
    reason_columns = [
        get(values, col("strongest")[rank]).alias(f"reason_{rank + 1}_{suffix}")
        for rank in range(NUM_LOAN_REASONS)
        for suffix, values in (
            ("feature", feature_names()),
            ("contribution", "contributions"),
        )
    ]
    return explained_df.select("loan_id", *reason_columns)


def application_reason_codes(explained_df: DataFrame, top_n: int) -> DataFrame:
    """Return one row per application and reason, worded for an adverse-action notice."""
    reasons = posexplode(F.slice("strongest", 1, top_n)).alias("rank", "place")
    contribution = get("contributions", "place")
    direction = when(contribution > 0, "increases risk").otherwise("decreases risk")
    return explained_df.select("*", reasons).select(
        "application_id",
        (col("rank") + 1).alias("reason_rank"),
        get(feature_names(), "place").alias("feature"),
        get(feature_array(), "place").alias("feature_value"),
        contribution.alias("contribution"),
        direction.alias("direction"),
    )


def feature_importance(explained_df: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute and rank each feature's mean absolute contribution and mean split gain."""
    means = [expr(f"avg(abs(contributions[{i}]))") for i in range(len(MODEL_FEATURES))]
    shapley_df = explained_df.agg(array(*means).alias("means")).select(
        inline(_zip_with_feature_names("means", "shapley_importance"))
    )
    gain_df = (
        trees.select(inline("nodes"))
        .groupBy("feature")
        .agg(count("*").alias("split_count"), avg("gain").alias("gain_importance"))
    )

    def rank_by(column: str) -> Column:
        # An unpartitioned window is safe here: there is only one row per model feature.
        window = Window.orderBy(desc(column), "feature")
        return when(col(column).isNotNull(), row_number().over(window))

    return shapley_df.join(gain_df, "feature", "left").select(
        "feature",
        "shapley_importance",
        rank_by("shapley_importance").alias("shapley_rank"),
        zero_if_null("split_count").alias("split_count"),
        "gain_importance",
        rank_by("gain_importance").alias("gain_rank"),
    )


def _zip_with_feature_names(array_column: str, field_name: str) -> Column:
    """Zip feature names and per-feature values into structs of ``feature`` and ``field_name``."""
    return arrays_zip(
        feature_names().alias("feature"), col(array_column).alias(field_name)
    )
