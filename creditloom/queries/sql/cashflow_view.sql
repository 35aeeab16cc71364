-- uses: forecast_metrics dim_segment
WITH compared AS (
    SELECT
        *,
        if(is_forecast, NULL, actual_cash_flow - forecasted_cash_flow)::DECIMAL(18, 2) AS error,
        nullif(abs(actual_cash_flow) * 100, 0)::HUGEINT AS cents,
        sign(error) * (((abs(error) * 100)::HUGEINT * 2000000 + cents) // (2 * cents)) / 10000 AS pct
    FROM (SELECT DISTINCT * FROM affiliate_forecasts)
)
SELECT
    book_id, segment_id, month_key, grade_bucket, region, is_forecast,
    actual_cash_flow, forecasted_cash_flow, upper_bound, lower_bound,
    if(is_forecast, upper_bound - lower_bound, NULL)::DECIMAL(18, 2) AS confidence_interval_width,
    error AS forecast_error,
    pct AS forecast_error_pct,
    avg(abs(pct)) OVER (
        PARTITION BY book_id, segment_id, is_forecast ORDER BY month_key ROWS 2 PRECEDING
    ) AS rolling_3m_mape,
    model_mape, benchmark_mape, lift_pp, model_bias, n_validation_steps,
    CASE
        WHEN is_forecast THEN NULL
        WHEN pct < -5 THEN 'Structural — Disbursement Surge'
        WHEN pct > 5 THEN 'Behavioral — Repayment Acceleration'
        ELSE 'Within Normal Variance'
    END AS variance_driver,
    if(forecasted_cash_flow >= 0, 'Surplus', 'Deficit') AS cash_flow_status,
    CASE
        WHEN is_forecast OR actual_cash_flow IS NULL THEN NULL
        WHEN sign(actual_cash_flow) = sign(forecasted_cash_flow) THEN 'Direction Correct'
        ELSE 'Direction Wrong'
    END AS direction_accuracy
FROM compared
JOIN forecast_metrics USING (book_id, segment_id)
LEFT JOIN dim_segment USING (segment_id)
