-- uses: valid_applications
SELECT
    application_id,
    total_outflow / (total_inflow + 1e-9) AS withdrawal_deposit_ratio,
    100 * installment / (annual_inc / 12 + 1e-9) AS burden_pct,
    loan_amnt / annual_inc AS loan_to_income,
    distress_duration_6m,
    withdrawal_deposit_ratio > 1 AS overspending,
    burden_pct > 40 AS unaffordable,
    loan_to_income > 0.5 AS high_leverage,
    distress_duration_6m >= 3 AS persistent_distress,
    overspending::INT + unaffordable::INT + high_leverage::INT + persistent_distress::INT
        AS warning_count
FROM valid_applications
