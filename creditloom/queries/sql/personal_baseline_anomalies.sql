-- uses: customer_month
WITH baselines AS (
    SELECT
        customer_id,
        month_key,
        withdrawal_deposit_ratio,
        list(withdrawal_deposit_ratio) OVER (
            PARTITION BY customer_id ORDER BY month_key ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM customer_month
)
SELECT
    * EXCLUDE (earlier),
    list_avg(earlier) AS baseline_mean,
    if(list_stddev_samp(earlier) < 1e-9, 0, list_stddev_samp(earlier)) AS baseline_std,
    (withdrawal_deposit_ratio - baseline_mean) / nullif(baseline_std, 0) AS deviation_std,
    withdrawal_deposit_ratio - (baseline_mean + 2 * baseline_std) > 1e-9 AS spike_flag
FROM baselines
WHERE len(earlier) = 6
