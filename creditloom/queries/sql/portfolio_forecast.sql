-- uses: forecast_metrics
SELECT
    book_id,
    segment_id,
    coalesce(sum(forecasted_cash_flow), 0)::DECIMAL(18, 2) AS total_forecast,
    avg(forecasted_cash_flow) AS avg_monthly,
    min(forecasted_cash_flow) AS min_monthly,
    max(forecasted_cash_flow) AS max_monthly,
    if(total_forecast > 0, 'Surplus', 'Deficit') AS status,
    (row_number() OVER (PARTITION BY book_id ORDER BY total_forecast DESC, segment_id))::INT
        AS segment_rank,
    model_mape,
    benchmark_mape
FROM (SELECT DISTINCT * FROM affiliate_forecasts WHERE is_forecast)
JOIN forecast_metrics USING (book_id, segment_id)
GROUP BY book_id, segment_id, model_mape, benchmark_mape
