-- uses: behavior_anomalies fact_features population_stats fact_predictions loan_features
SELECT
    loan_id, month_key, customer_id, anomaly_type, anomaly_severity,
    withdrawal_deposit_ratio AS current_wd_ratio,
    (SELECT pop_avg_wd_ratio FROM population_stats) AS population_avg_wd_ratio,
    wd_ratio_deviation_std, closing_balance, mean_balance, balance_slope_3m, distress_duration_6m,
    overdraft_flag, behavioral_risk_score, cashout_proportion,
    withdrawal_spike_flag, balance_deterioration_flag, risk_migration_flag,
    default_probability, risk_tier, p.loan_amnt, p.grade,
    dti, int_rate, annual_inc, l.addr_state, fico_mid, interest_burden, term_months,
    default_probability >= 0.50 AND anomaly_severity >= 2 AS watchlist_flag
FROM behavior_anomalies
JOIN fact_features USING (customer_id, month_key)
JOIN account_links USING (customer_id)
JOIN fact_predictions AS p USING (loan_id)
JOIN loan_features AS l USING (loan_id)
ORDER BY anomaly_severity DESC, default_probability DESC
