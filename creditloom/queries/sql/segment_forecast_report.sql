-- uses: forecast_metrics
SELECT
    book_id, segment_id, month_key, is_forecast,
    actual_cash_flow, forecasted_cash_flow, lower_bound, upper_bound,
    CASE WHEN NOT is_forecast THEN
        100 * (actual_cash_flow - forecasted_cash_flow) / (abs(actual_cash_flow)::DOUBLE + 1e-9)
    END AS error_pct,
    coalesce(
        sum(forecasted_cash_flow) FILTER (is_forecast) OVER (PARTITION BY book_id, segment_id), 0
    )::DECIMAL(18, 2) AS horizon_total,
    if(horizon_total > 0, 'Surplus', 'Net outflow') AS outlook,
    model_mape, benchmark_mape, lift_pp, n_validation_steps
FROM (SELECT DISTINCT * FROM affiliate_forecasts)
JOIN forecast_metrics USING (book_id, segment_id)
QUALIFY is_forecast
    OR row_number() OVER (PARTITION BY book_id, segment_id, is_forecast ORDER BY month_key DESC) <= 6
