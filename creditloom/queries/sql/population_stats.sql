-- uses: fact_features
SELECT
    count(*) AS row_count,
    avg(withdrawal_deposit_ratio) AS pop_avg_wd_ratio,
    stddev_samp(withdrawal_deposit_ratio) AS pop_std_wd_ratio,
    avg(balance_vol_3m) AS pop_avg_vol,
    stddev_samp(balance_vol_3m) AS pop_std_vol,
    avg(distress_duration_6m) AS pop_avg_distress,
    stddev_samp(distress_duration_6m) AS pop_std_distress,
    avg(behavioral_risk_score) AS pop_avg_risk,
    stddev_samp(behavioral_risk_score) AS pop_std_risk,
    quantile_cont(withdrawal_deposit_ratio, 0.95) AS wd_ratio_95th,
    quantile_cont(behavioral_risk_score, 0.95) AS risk_score_95th,
    quantile_cont(distress_duration_6m::DOUBLE, 0.90) AS distress_90th
FROM fact_features
