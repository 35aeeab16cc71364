-- uses: fact_predictions loan_features customer_behavior
WITH joined AS (
    SELECT
        *,
        least(coalesce(avg_behavioral_risk_score, 0), 1) AS r,
        0.60 * default_probability + 0.40 * r AS composite
    FROM (SELECT loan_id, prediction_month, default_probability, risk_tier FROM fact_predictions)
    JOIN loan_features USING (loan_id)
    LEFT JOIN account_links USING (loan_id)
    LEFT JOIN customer_behavior USING (customer_id)
)
SELECT
    loan_id, prediction_month, grade, grade_encoded, loan_amnt, int_rate, installment, dti,
    annual_inc, term_months, fico_mid, loan_to_income, interest_burden, revol_util, has_pub_rec,
    issue_year, addr_state, default_probability,
    risk_tier AS model_risk_tier,
    default_flag AS actual_outcome,
    avg_withdrawal_deposit_ratio, avg_distress_duration, avg_balance_volatility,
    overdraft_frequency, total_overdraft_months, avg_closing_balance, avg_cashout_proportion,
    round(100 * r, 2) AS behavioral_stress_score,
    round(composite, 6) AS composite_risk_score,
    CASE
        WHEN composite >= 0.60 - 1e-9 THEN 'Watch'
        WHEN composite >= 0.45 - 1e-9 THEN 'High'
        WHEN composite >= 0.25 - 1e-9 THEN 'Medium'
        ELSE 'Low'
    END AS composite_risk_tier,
    coalesce(default_probability >= 0.60 AND avg_distress_duration >= 3, false) AS watchlist_flag,
    composite_risk_tier IN ('High', 'Watch') AS portfolio_at_risk_flag
FROM joined
