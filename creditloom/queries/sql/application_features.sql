-- uses: valid_applications
SELECT
    application_id, txn_count, mean_amount, std_amount,
    std_amount / (mean_amount + 1e-9) AS cv_amount,
    total_outflow / (total_inflow + 1e-9) AS withdrawal_deposit_ratio,
    cashout_amount / (total_outflow + total_inflow + 1e-9) AS cashout_proportion,
    total_outflow / (mean_balance + 1e-9) AS max_withdrawal_to_balance,
    (closing_balance * 10 < mean_balance)::DOUBLE AS overdraft_flag,
    std_balance AS balance_vol_3m,
    balance_slope_3m, txn_count_lag1,
    mom_change_pct / 100 AS mean_amount_mom_change,
    distress_duration_6m, mean_balance, closing_balance,
    loan_amnt, term_months, int_rate, installment,
    grade AS grade_encoded,
    annual_inc, dti,
    (fico_low + fico_high) / 2 AS fico_mid,
    open_acc, revol_util, revol_bal,
    loan_amnt / (annual_inc + 1e-9) AS loan_to_income,
    installment / (annual_inc / 12 + 1e-9) AS interest_burden,
    (revol_util > 75)::DOUBLE AS high_revol_util_flag,
    (pub_rec > 0)::DOUBLE AS has_pub_rec,
    grade_encoded * distress_duration_6m AS grade_x_distress,
    grade_encoded * balance_vol_3m AS grade_x_volatility,
    grade_encoded * withdrawal_deposit_ratio AS grade_x_withdrawal,
    dti * distress_duration_6m AS dti_x_distress,
    interest_burden * overdraft_flag AS burden_x_overdraft,
    fico_mid * balance_vol_3m AS fico_x_volatility,
    dti * withdrawal_deposit_ratio AS dti_x_withdrawal,
    annual_inc * cashout_proportion AS income_x_cashout,
    0.30 * least(distress_duration_6m / 6, 1) + 0.25 * least(withdrawal_deposit_ratio / 3, 1)
        + 0.20 * least(balance_vol_3m / 5000, 1) + 0.15 * overdraft_flag
        + 0.10 * least(cashout_proportion, 1) AS behavioral_risk_score
FROM valid_applications
