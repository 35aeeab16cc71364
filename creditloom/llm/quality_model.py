"""A quality classifier: regularised quadratic discriminant analysis over text statistics.

Good and bad documents are each modelled as a Gaussian. Fitting takes one aggregation over all
labelled rows; scoring compares the two log densities using Cholesky factors that are precomputed
and stored in the model.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from creditloom.llm.corpus import text_or_empty
from creditloom.llm.text_arrays import iter_text_chunks
from creditloom.llm.text_statistics import PRIOR_RATES, compute_text_statistics

N_STATISTICS = len(PRIOR_RATES)

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, and the inverse of the Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self) -> Column:
        """Return the log density of the ``statistics`` column, up to an additive constant.

        Only the Mahalanobis and log-determinant terms are included.
        """
        whitened_mean = self.whitening @ self.mean
        whitened_exprs = (
            " + ".join(
                f"{float(w)!r}D * statistics[{j}]" for j, w in enumerate(row[: i + 1])
            )
            for i, row in enumerate(self.whitening)
        )
        squared_exprs = (
            f"pow({z} - ({float(mu)!r}D), 2)"
            for z, mu in zip(whitened_exprs, whitened_mean)
        )
        return float(np.log(np.diag(self.whitening)).sum()) - 0.5 * expr(
            " + ".join(squared_exprs)
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the prior log odds of label 1, and the class densities if both were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self) -> Column:
        """Return the probability of label 1, given the ``statistics`` column."""
        log_odds = lit(self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density() - self.classes[0].log_density()
        return 1 / (1 + exp(-log_odds))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, computed solely from its full text.

    Every row gets a result, including duplicates and rows with a null id. Null and empty texts give
    no evidence of low quality, so they default to the statistics of ordinary prose. Other columns
    are ignored.
    """

    def compute_batch_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            values = compute_text_statistics(chunk["text"]).ravel()
            rows = pa.FixedSizeListArray.from_arrays(values, N_STATISTICS)
            statistics = rows.cast(pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "statistics": statistics})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        compute_batch_statistics, "doc_id long, statistics array<double>"
    )


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> Discriminant:
    """Fit the model on ``statistics`` and ``label``, ignoring labels other than 0 and 1.

    As in Friedman (1989), each class's covariance is blended with the pooled one by ``pooling``,
    and then shrunk towards the pooled variances by ``shrinkage``. If either label is missing, every
    document's score is the smoothed proportion of label 1, which is 0.5 with no examples.
    """
    moments = _compute_class_moments(examples.filter(col("label").isin(0, 1)))
    counts = moments[:, 0, 0]
    prior_log_odds = log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return Discriminant(prior_log_odds, None)

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    target = np.diag(np.diag(pooled))
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (
        (1 - shrinkage) * blended
        + shrinkage * target
        + _MIN_VARIANCE * np.eye(N_STATISTICS)
    )
    whitening_matrices = np.tril(np.linalg.inv(np.linalg.cholesky(shrunk)))
    return Discriminant(prior_log_odds, tuple(map(Gaussian, means, whitening_matrices)))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label, giving count, sums and cross products."""
    terms = ["1D", *(f"statistics[{i}]" for i in range(N_STATISTICS))]
    rows, columns = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, totals in (
        examples.groupBy("label").agg(expr(f"array({sum_exprs})")).collect()
    ):
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = totals
    return moments
