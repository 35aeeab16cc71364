-- uses: application_fields application_checks
SELECT *
FROM (SELECT application_id, field, number FROM application_fields) PIVOT (
    max(number) FOR field IN (
        loan_amnt, term_months, int_rate, installment, grade, annual_inc, dti, fico_low, fico_high,
        open_acc, revol_util, revol_bal, pub_rec, txn_count, mean_amount, std_amount,
        total_outflow, total_inflow, cashout_amount, closing_balance, mean_balance, std_balance,
        distress_duration_6m, balance_slope_3m, txn_count_lag1, mom_change_pct
    )
)
WHERE application_id IN (SELECT application_id FROM application_checks WHERE is_valid)
