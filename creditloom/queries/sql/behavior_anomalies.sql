-- uses: fact_features population_stats
WITH judged AS (
    SELECT
        customer_id,
        month_key,
        coalesce(
            withdrawal_deposit_ratio > wd_ratio_95th
            AND withdrawal_deposit_ratio > pop_avg_wd_ratio + 2 * pop_std_wd_ratio, false
        ) AS withdrawal_spike_flag,
        (closing_balance * 10)::DOUBLE < mean_balance AND balance_slope_3m < 0
            AS balance_deterioration_flag,
        behavioral_risk_score > risk_score_95th AND distress_duration_6m >= distress_90th
            AS risk_migration_flag,
        withdrawal_spike_flag::INT + balance_deterioration_flag::INT + risk_migration_flag::INT
            AS anomaly_severity,
        CASE
            WHEN anomaly_severity = 3 THEN 'Multiple Anomalies'
            WHEN withdrawal_spike_flag THEN 'Withdrawal Ratio Spike'
            WHEN balance_deterioration_flag THEN 'Balance Deterioration'
            ELSE 'High Risk Profile'
        END AS anomaly_type,
        round((withdrawal_deposit_ratio - pop_avg_wd_ratio) / nullif(pop_std_wd_ratio, 0), 2)
            AS wd_ratio_deviation_std
    FROM fact_features, population_stats
)
SELECT * FROM judged WHERE anomaly_severity > 0
