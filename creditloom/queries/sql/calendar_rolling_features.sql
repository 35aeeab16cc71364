-- uses: customer_month
WITH pairs AS (
    SELECT
        earlier.* EXCLUDE (month_key),
        now.month_key,
        date_diff('month', earlier.month_key, now.month_key) AS back
    FROM customer_month AS now
    JOIN customer_month AS earlier USING (customer_id)
)
SELECT
    customer_id,
    month_key,
    sum(std_balance) FILTER (back <= 2) / 3 AS balance_vol_3m,
    sum(CASE back WHEN 0 THEN closing_balance WHEN 2 THEN -closing_balance END)::DOUBLE / 2
        AS balance_slope_3m,
    coalesce(max(txn_count) FILTER (back = 1), 0) AS txn_count_lag1,
    CASE WHEN coalesce(max(mean_amount) FILTER (back = 1), 0) = 0 THEN 0
    ELSE greatest(-10, least(10,
        (max(mean_amount) FILTER (back = 0) - max(mean_amount) FILTER (back = 1))
        / (abs(max(mean_amount) FILTER (back = 1)) + 1e-9)
    )) END AS mean_amount_mom_change,
    sum(distress_flag)::INT AS distress_duration_6m,
    count(*)::INT AS active_months_6m
FROM pairs
WHERE back BETWEEN 0 AND 5
GROUP BY customer_id, month_key
