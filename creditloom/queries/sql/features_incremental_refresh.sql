-- uses: ledger_clean fact_features
WITH arrivals AS (
    SELECT customer_id, month_key, min(received_at) AS earliest, max(received_at) AS latest
    FROM ledger_clean
    JOIN ledger_entries USING (txn_id)
    GROUP BY customer_id, month_key
)
SELECT
    customer_id, month_key, txn_count, total_outflow, total_inflow, closing_balance, mean_balance,
    std_balance, withdrawal_deposit_ratio, overdraft_flag, balance_vol_3m, balance_slope_3m,
    txn_count_lag1, mean_amount_mom_change, distress_duration_6m,
    CASE
        WHEN earliest >= TIMESTAMP '2020-03-16' THEN 'new'
        WHEN latest >= TIMESTAMP '2020-03-16' THEN 'amended'
        ELSE 'carried'
    END AS row_state
FROM fact_features
JOIN arrivals USING (customer_id, month_key)
