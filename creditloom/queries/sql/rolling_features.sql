-- uses: customer_month
SELECT
    customer_id,
    month_key,
    (std_balance + lag(std_balance, 1, 0) OVER w + lag(std_balance, 2, 0) OVER w) / 3
        AS balance_vol_3m,
    (closing_balance - lag(closing_balance, 2, 0) OVER w)::DOUBLE / 2 AS balance_slope_3m,
    lag(txn_count, 1, 0) OVER w AS txn_count_lag1,
    CASE WHEN lag(mean_amount, 1, 0) OVER w = 0 THEN 0 ELSE greatest(-10, least(10,
        (mean_amount - lag(mean_amount) OVER w) / (abs(lag(mean_amount) OVER w) + 1e-9)
    )) END AS mean_amount_mom_change,
    (sum(distress_flag) OVER (w ROWS 5 PRECEDING))::INT AS distress_duration_6m
FROM customer_month
WINDOW w AS (PARTITION BY customer_id ORDER BY month_key)
