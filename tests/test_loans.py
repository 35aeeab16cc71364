import math

import pytest
from creditloom.features.loans import (
    clean_loans,
    loan_features,
    loan_ratios,
    generate_surrogate_ids,
)
from creditloom.features.master import select_latest_from_master, model_matrix
from creditloom.mart.checks import find_size_violations
from creditloom.queries import loans
from tests.builders import collect_by_key, make_df, make_loan
from tests.compare import assert_same_rows


def make_clean_loans_df(spark, rows):
    return clean_loans(make_df(spark, "loan_book", rows))


def test_only_resolved_and_complete_loans_are_kept(spark):
    invalid_fields = [
        {"loan_status": status} for status in ("Current", "fully paid", None)
    ]
    invalid_fields += [
        {"loan_amnt": None},
        {"annual_inc": None},
        {"grade": None},
        {"issue_d": "2016-03"},
    ]
    rows = [
        make_loan(1),
        make_loan(1),
        make_loan(2, loan_status="Default", grade="b", dti=math.inf),
    ]
    rows += [make_loan(10 + i, **fields) for i, fields in enumerate(invalid_fields)]
    valid_df = make_clean_loans_df(spark, rows).select(
        "loan_id", "default_flag", "grade_encoded", "dti"
    )
    assert_same_rows(valid_df, [(1, 0, 2, 15.0), (2, 1, None, None)])


def test_missing_utilisation_is_imputed_with_median_before_flagging(spark):
    rows = [make_loan(1, revol_util="70%"), make_loan(2, revol_util="90")]
    rows.append(make_loan(3, revol_util="", pub_rec=None))
    imputed = collect_by_key(
        loan_features(make_clean_loans_df(spark, [*rows, rows[0]])), "loan_id"
    )[3]
    assert (imputed.revol_util, imputed.high_revol_util_flag, imputed.has_pub_rec) == (
        80,
        1,
        0,
    )


def test_column_size_limits_are_checked_after_rounding(spark):
    rows = [
        make_loan(1, int_rate="999.9994", grade="ÅÄ", dti=None),
        make_loan(2, int_rate="-999.9995", grade="B  "),
        make_loan(3, annual_inc=0),
    ]
    assert_same_rows(
        find_size_violations(loan_ratios(make_clean_loans_df(spark, rows))),
        [
            (2, "int_rate", "overflow"),
            (2, "grade", "too long"),
            (3, "loan_to_income", "overflow"),
            (3, "interest_burden", "overflow"),
        ],
    )


def test_surrogate_ids_are_contiguous_shuffled_and_deterministic(portfolio, configure):
    loan_book_df = portfolio.table("loan_book")
    ids_pdf = generate_surrogate_ids(loan_book_df).toPandas()
    assert sorted(ids_pdf["surrogate_id"]) == [f"C{i:08d}" for i in range(len(ids_pdf))]
    assert abs(ids_pdf["loan_id"].rank().corr(ids_pdf["surrogate_id"].rank())) < 0.1
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        generate_surrogate_ids(loan_book_df.repartition(5)),
        ids_pdf.itertuples(index=False),
    )


def test_model_matrix_matches_latest_master_rows(portfolio):
    assert_same_rows(
        model_matrix(select_latest_from_master(portfolio.master)), portfolio.matrix
    )
