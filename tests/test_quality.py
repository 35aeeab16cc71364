"""Quality checks for model outputs and estimates on full tables."""

import math

import numpy as np
import pandas as pd
import pytest
from creditloom.queries import loans, models, scores
from tests.builders import make_df, make_loan, score
from tests.compare import assert_same_rows, run_reference_sql

SEGMENT_MONTH_KEY = ["segment_id", "month_key"]


@pytest.fixture(scope="module")
def dense_dir(tables_dir) -> str:
    """Return the path of a dataset large enough for most segments to issue loans every month."""
    return str(tables_dir / "sf0.1")


@pytest.fixture(scope="module")
def series(dense_dir) -> pd.DataFrame:
    """Return the monthly time series of the segments that have no gaps."""
    monthly_pdf = (
        run_reference_sql(dense_dir, "monthly_series")
        .to_pandas()
        .sort_values(SEGMENT_MONTH_KEY)
    )
    gap_free_pdf = monthly_pdf.groupby("segment_id").filter(
        lambda group: not group["is_gap"].any()
    )
    assert not gap_free_pdf.empty
    return gap_free_pdf.astype({"net_cash_flow": float, "total_disbursements": float})


def test_reason_codes_are_the_largest_attributions(spark, small_dir):
    attributions_pdf = models.loan_attributions(spark, small_dir).toPandas()
    ranked_pdf = attributions_pdf.assign(
        size=-attributions_pdf["contribution"].abs()
    ).sort_values(["size", "feature"])
    expected = [
        (loan_id, *group[["feature", "contribution"]].head(3).to_numpy().ravel())
        for loan_id, group in ranked_pdf.groupby("loan_id")
    ]
    assert_same_rows(models.loan_reason_codes(spark, small_dir), expected)


def test_calibrated_deciles_require_older_loans_and_preserve_raw_score_order(
    spark, tmp_path
):
    def get_loan_status(defaulted: bool) -> str:
        return "Charged Off" if defaulted else "Fully Paid"

    loan_rows = [make_loan(i, loan_status=get_loan_status(i >= 18)) for i in range(20)]
    loan_rows += [
        make_loan(100 + i, issue_d="Jan-2015", loan_status=get_loan_status(i == 0))
        for i in range(2)
    ]
    score_rows = [
        score(i, i / 20, model=name)
        for i in range(20)
        for name in ("champion", "newcomer")
    ]
    score_rows += [score(100, 0.5), score(101, 0.5)]
    for name, rows in (("loan_book", loan_rows), ("loan_scores", score_rows)):
        make_df(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    deciles = (
        scores.calibrated_decile_table(spark, str(tmp_path))
        .orderBy("decile_no")
        .collect()
    )
    assert {(row.model_name, row.mean_score) for row in deciles} == {("champion", 0.5)}
    assert [row.defaults for row in deciles] == [2, *[0] * 9]
