"""Incremental stores for application decisions and loan predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from creditloom.features.applications import check_applications, serving_features
from creditloom.features.loans import is_recent
from creditloom.models.scoring import read_trees, with_probability
from creditloom.models.trees import load_forest
from creditloom.risk.scores import PREDICTION_FACT_SCHEMA, predicted_loans
from creditloom.sources.files import join_path
from creditloom.sources.scratch import materialize, new_scratch_path
from creditloom.sources.versioned import VersionedTable

DECISION_SCHEMA = {
    "application_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "status": "string",
    "failed_fields": "string",
    "default_probability": "double",
    "risk_tier": "string",
}


class DecisionStore:
    """Stores exactly one decision per application, keeping the first even if the model changes."""

    source = "loan_applications"

    def __init__(self, spark: SparkSession, store_dir: str, model_path: str):
        self.spark, self.store_dir = spark, store_dir
        self.forest = load_forest(read_trees(spark, model_path))
        self.decisions = VersionedTable(
            spark, join_path(store_dir, "decisions"), DECISION_SCHEMA
        )

    def add(self, batch: DataFrame) -> None:
        validated_df = materialize(check_applications(batch))
        existing_df = self.decisions.lookup(validated_df.select("application_id"))
        new_df = validated_df.join(existing_df, "application_id", "left_anti")
        passthrough_columns = ("submitted_at", "failed_fields")
        scored_df = with_probability(
            serving_features(new_df.filter("is_valid"), *passthrough_columns),
            self.forest,
        )
        rejected_df = new_df.filter(~col("is_valid")).select(
            "application_id", *passthrough_columns
        )
        self.decisions.write(
            scored_df.withColumn("status", lit("scored")).unionByName(
                rejected_df.withColumn("status", lit("rejected")),
                allowMissingColumns=True,
            )
        )

    def read(self) -> DataFrame:
        return self.decisions.read()


class PredictionStore:
    """Maintains the prediction fact table, with ``scored_at``, for a snapshot of cleaned ``loans``."""

    source = "loan_scores"

    def __init__(self, spark: SparkSession, store_dir: str, loans: DataFrame):
        self.spark, self.store_dir = spark, store_dir
        required_columns = (
            "loan_id",
            "issue_date",
            "loan_amnt",
            "grade",
            "addr_state",
            "default_flag",
        )
        recent_loans = loans.filter(is_recent()).select(*required_columns)
        self.loans = VersionedTable(
            spark,
            new_scratch_path(spark, "loans"),
            dict(recent_loans.dtypes),
            bucket_by="loan_id",
        )
        self.loans.replace(recent_loans)
        schema = {**PREDICTION_FACT_SCHEMA, "scored_at": "timestamp_ntz"}
        self.predictions = VersionedTable(
            spark,
            join_path(store_dir, "predictions"),
            schema,
            key=["loan_id"],
            bucket_by="loan_id",
        )

    def add(self, batch: DataFrame) -> None:
        """Upsert predictions, keeping the latest score per loan and breaking ties by higher score."""
        loans = self.loans.lookup(batch.select("loan_id").distinct())
        incoming_df = materialize(predicted_loans(loans, batch))
        sort_key = struct("scored_at", "default_probability")
        existing_df = self.predictions.lookup(incoming_df.select("loan_id"))
        joined_df = incoming_df.join(
            existing_df.select("loan_id", sort_key.alias("stored")), "loan_id", "left"
        )
        self.predictions.write(
            joined_df.filter(col("stored").isNull() | (sort_key > col("stored")))
        )

    def read(self) -> DataFrame:
        return self.predictions.read()
