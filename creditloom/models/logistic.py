"""L2-regularised logistic regression for loan default, with optional monotonic constraints.

With 39 features the Hessian is small, so Newton's method converges in about seven passes over the
data, versus sixty for Spark ML's quasi-Newton solver. All models are fitted in the same passes:
each task computes partial gradient and Hessian sums per model, and Spark aggregates them.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, expr, inline

from creditloom.errors import ModelError
from creditloom.features.master import MODEL_FEATURES
from creditloom.functions.numbers import sigmoid
from creditloom.models.batches import arrays_to_matrix, feature_array
from creditloom.sources.outputs import OutputDataset
from creditloom.sources.schemas import create_literal_df, table_literal
from creditloom.sources.scratch import materialize

# The objective is the mean log loss plus L2_PENALTY times the sum of squared coefficients.
L2_PENALTY = 0.005
MAX_ITERATIONS = 50

# Newton's method converges quadratically, so the error is about the square of the last step.
STEP_TOLERANCE = 1e-5

INTERCEPT = "(intercept)"

LOGISTIC_MODEL = OutputDataset(
    "logistic_model",
    {
        "feature": "string",
        "mean": "double",
        "deviation": "double",
        "coefficient": "double",
    },
    "csv",
)


class ModelSpec(NamedTuple):
    """A model's training row filter, features and non-decreasing monotonic constraints."""

    trains_on: Column
    features: Collection[str] = MODEL_FEATURES
    rising_in: Collection[str] = ()


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted model's standardised coefficients, with feature means and standard deviations."""

    intercept: float
    coefficients: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def probability(self, deltas: Mapping[str, float] | None = None) -> Column:
        """Return each row's default probability, after adding any ``deltas`` to its features."""
        intercept, weights = self.on_raw_scale()
        return _predict_probability(
            f"{intercept!r}D", [f"{weight!r}D" for weight in weights], deltas or {}
        )

    def on_raw_scale(self) -> tuple[float, list[float]]:
        """Return the intercept and coefficients for unstandardised features."""
        weights = self.coefficients * _safe_reciprocal(self.deviations)
        return float(self.intercept - weights @ self.means), weights.tolist()

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a human-readable table."""
        terms = zip(MODEL_FEATURES, self.means, self.deviations, self.coefficients)
        rows = [(INTERCEPT, None, None, self.intercept), *terms]
        LOGISTIC_MODEL.write(
            create_literal_df(spark, rows, LOGISTIC_MODEL.schema), model_dir
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel":
        rows = LOGISTIC_MODEL.read(spark, model_dir).head(len(MODEL_FEATURES) + 2)
        terms = {row.feature: row for row in rows}
        if set(terms) != {INTERCEPT, *MODEL_FEATURES}:
            raise ModelError(
                f"the logistic model in {model_dir} does not list the model features"
            )
        columns = (
            np.array([terms[feature][column] for feature in MODEL_FEATURES])
            for column in ("coefficient", "mean", "deviation")
        )
        return cls(terms[INTERCEPT].coefficient, *columns)


def score_with_models(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Return one row per input row and model, adding the ``model`` name and its ``score``."""
    model_params = table_literal(
        [(name, *model.on_raw_scale()) for name, model in models.items()],
        {"model": "string", "_offset": "double", "_slopes": "array<double>"},
    )
    weights = [f"_slopes[{index}]" for index in range(len(MODEL_FEATURES))]
    return (
        df.select("*", inline(model_params))
        .withColumn("score", _predict_probability("_offset", weights, {}))
        .drop("_offset", "_slopes")
    )


def fit_logistic(
    features_df: DataFrame, specs: Mapping[str, ModelSpec]
) -> dict[str, LogisticModel]:
    """Fit a model for each spec whose training rows contain both label classes.

    Features are standardised over each spec's training rows; constant features get zero weight.
    """
    if not specs:
        return {}
    train_df = materialize(
        features_df.select(
            feature_array().alias("features"),
            "default_flag",
            array(*(spec.trains_on for spec in specs.values())).alias("trains"),
        ).filter(array_contains("trains", True))
    )
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
    summary = metrics.summary(array_to_vector(col("features"))).alias("summary")
    strata = (
        train_df.groupBy("trains")
        .agg(F.sum("default_flag").alias("defaults"), summary)
        .collect()
    )

    solvers = []
    for spec_index, spec in enumerate(specs.values()):
        spec_strata = [stratum for stratum in strata if stratum.trains[spec_index]]
        n_defaults = sum(s.defaults for s in spec_strata)
        n_loans = sum(s.summary["count"] for s in spec_strata)
        if 0 < n_defaults < n_loans:
            means, stds = _pooled_mean_std([stratum.summary for stratum in spec_strata])
            solvers.append(
                _NewtonSolver(spec_index, spec, n_defaults / n_loans, means, stds)
            )

    names = list(specs)
    for _ in range(MAX_ITERATIONS):
        active_solvers = [solver for solver in solvers if not solver.is_done]
        if not active_solvers:
            return {names[solver.place]: solver.model() for solver in solvers}
        for solver, stats in zip(
            active_solvers, _aggregate_solver_stats(train_df, active_solvers)
        ):
            solver.advance(stats)
    raise ModelError(f"the logistic fit did not converge in {MAX_ITERATIONS} passes")


def _pooled_mean_std(summaries: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Combine group summaries into each feature's overall mean and sample standard deviation."""
    counts = np.array([summary["count"] for summary in summaries])
    means, variances, minima, maxima = (
        np.array([summary[metric].toArray() for summary in summaries])
        for metric in ("mean", "variance", "min", "max")
    )
    mean = counts @ means / counts.sum()
    variance = ((counts - 1) @ variances + counts @ (means - mean) ** 2) / (
        counts.sum() - 1
    )
    return mean, np.sqrt(variance) * (minima.min(axis=0) < maxima.max(axis=0))


class _NewtonSolver:
    """Projected Newton solver for one spec. ``point`` holds the intercept and coefficients."""

    def __init__(
        self,
        spec_index: int,
        spec: ModelSpec,
        base_rate: float,
        means: np.ndarray,
        stds: np.ndarray,
    ):
        self.place = spec_index
        self.means = means
        self.deviations = stds
        self.scales = _safe_reciprocal(stds) * np.isin(
            MODEL_FEATURES, list(spec.features)
        )
        is_monotone = [False, *(name in spec.rising_in for name in MODEL_FEATURES)]
        self.floor = np.where(is_monotone, 0.0, -np.inf)
        self.point = np.concatenate(
            [[np.log(base_rate / (1 - base_rate))], np.zeros(len(means))]
        )
        self.best_point = self.point
        self.best_loss = np.inf
        self.is_done = False

    def sums(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the row count and summed log loss, gradient and Hessian at ``point``, flattened."""
        inputs = np.column_stack(
            [np.ones(len(labels)), (features - self.means) * self.scales]
        )
        margins = inputs @ self.point
        probs = np.exp(-np.logaddexp(0, -margins))
        loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs
        return np.concatenate(
            [[len(labels), loss], (probs - labels) @ inputs, hessian.ravel()]
        )

    def advance(self, stats: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half if the previous step increased the loss."""
        n_params = len(self.point)
        (loss,), gradient, hessian = np.split(stats[1:] / stats[0], [1, 1 + n_params])
        penalties = np.where(np.arange(n_params) > 0, L2_PENALTY, 0.0)
        loss += penalties @ self.point**2
        if loss > self.best_loss + 1e-12:
            self.point = (self.point + self.best_point) / 2
            return
        gradient = gradient + 2 * penalties * self.point
        hessian = hessian.reshape(n_params, n_params) + np.diag(2 * penalties)
        is_free = (self.point > self.floor) | (gradient < 0)
        step = np.zeros(n_params)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], -gradient[is_free]
        )
        self.best_point, self.best_loss = self.point, loss
        self.point = np.maximum(self.point + step, self.floor)
        self.is_done = np.abs(step).max() < STEP_TOLERANCE

    def model(self) -> LogisticModel:
        return LogisticModel(
            float(self.point[0]), self.point[1:], self.means, self.deviations
        )


def _aggregate_solver_stats(
    train_df: DataFrame, solvers: Sequence[_NewtonSolver]
) -> np.ndarray:
    """Aggregate all solvers' statistics in one pass. Each task emits one partial sum per element."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            features, train_flags = arrays_to_matrix(
                batch["features"]
            ), arrays_to_matrix(batch["trains"])
            labels = batch["default_flag"].to_numpy()
            masks = {solver: train_flags[:, solver.place] for solver in solvers}
            stats = np.hstack(
                [s.sums(features[mask], labels[mask]) for s, mask in masks.items()]
            )
            total = stats if total is None else total + stats
        if total is not None:
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    partial_sums = train_df.mapInArrow(
        aggregate_partition, "cell bigint, value double"
    ).groupBy("cell")
    totals = partial_sums.agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    return totals["value"].to_numpy().reshape(len(solvers), -1)


def _safe_reciprocal(stds: np.ndarray) -> np.ndarray:
    return np.divide(1.0, stds, out=np.zeros_like(stds), where=stds > 0)


def _predict_probability(
    intercept: str, weights: Sequence[str], deltas: Mapping[str, float]
) -> Column:
    values = (
        f"({name} + {deltas[name]})" if name in deltas else name
        for name in MODEL_FEATURES
    )
    log_odds = " + ".join(
        [intercept, *(f"{weight} * {value}" for weight, value in zip(weights, values))]
    )
    return sigmoid(expr(log_odds))
