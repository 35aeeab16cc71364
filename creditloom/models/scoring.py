"""Default probabilities and decisions from a saved tree model."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, transform

from creditloom.errors import ModelError
from creditloom.features.applications import serving_features, warning_count
from creditloom.functions.bands import recommended_action, risk_tier
from creditloom.functions.numbers import sigmoid
from creditloom.models.explain import top_feature_names, with_contributions
from creditloom.models.trees import Forest, log_odds
from creditloom.operators.isotonic import apply_isotonic
from creditloom.sources.files import exists
from creditloom.sources.schemas import SOURCE_SCHEMAS, conform_to_schema

NUM_APPLICATION_REASONS = 5

_NODE_FIELDS = (
    "feature",
    "threshold",
    "yes_pos",
    "no_pos",
    "leaf_value",
    "cover",
    "gain",
)


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved tree model, whether trained by this project or supplied externally."""
    if not exists(spark, path):
        raise ModelError(f"the tree model is missing: nothing is stored at {path}")
    nodes = transform(
        "nodes", lambda node: struct(*(node[n].alias(n) for n in _NODE_FIELDS))
    )
    try:
        trees = spark.read.parquet(path).select("tree_id", nodes.alias("nodes"))
        return conform_to_schema(
            trees, SOURCE_SCHEMAS["serving_trees"], "the tree model"
        )
    except (PySparkException, Py4JJavaError) as error:
        raise ModelError(
            f"the tree model is malformed: {path} is not a table of trees"
        ) from error


def with_probability(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``log_odds``, the uncalibrated ``default_probability`` and its ``risk_tier``."""
    return (
        df.withColumn("log_odds", log_odds(forest))
        .withColumn("default_probability", sigmoid("log_odds"))
        .withColumn("risk_tier", risk_tier("default_probability"))
    )


def score_applications(
    valid_df: DataFrame, forest: Forest, calibration: DataFrame | None = None
) -> DataFrame:
    """Return features, contributions, probability, tier, action and warnings per valid application.

    ``raw_score`` is the uncalibrated model output. Models trained with upweighted defaults
    overestimate risk, so pass their isotonic ``calibration`` blocks to correct the probability
    and tier.
    """
    features_df = serving_features(
        valid_df.withColumn("warning_count", warning_count()), "warning_count"
    )
    scored_df = with_contributions(
        features_df.withColumn("raw_score", sigmoid(log_odds(forest))), forest
    )
    if calibration is None:
        scored_df = scored_df.withColumn("default_probability", col("raw_score"))
    else:
        scored_df, blocks_df = (
            df.withColumn("model", lit(0)) for df in (scored_df, calibration)
        )
        scored_df = apply_isotonic(
            scored_df, blocks_df, "model", "raw_score", "default_probability"
        )
    return scored_df.withColumn(
        "risk_tier", risk_tier("default_probability")
    ).withColumns(
        {
            "recommended_action": recommended_action("risk_tier"),
            "top_reasons": concat_ws(",", *top_feature_names(NUM_APPLICATION_REASONS)),
        }
    )
