-- uses: fact_features
SELECT
    customer_id,
    avg(withdrawal_deposit_ratio) AS avg_withdrawal_deposit_ratio,
    avg(distress_duration_6m) AS avg_distress_duration,
    avg(balance_vol_3m) AS avg_balance_volatility,
    avg(overdraft_flag) AS overdraft_frequency,
    avg(cashout_proportion) AS avg_cashout_proportion,
    avg(closing_balance) AS avg_closing_balance,
    avg(mean_balance) AS avg_mean_balance,
    sum(overdraft_flag)::BIGINT AS total_overdraft_months,
    max(behavioral_risk_score) AS max_behavioral_risk_score,
    avg(behavioral_risk_score) AS avg_behavioral_risk_score,
    count(*) AS months_on_book_txn
FROM fact_features
GROUP BY customer_id
