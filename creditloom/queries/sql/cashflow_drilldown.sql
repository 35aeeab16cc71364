-- uses: cashflow_view
WITH levels AS (
    SELECT *, 'book' AS drill_level, 'All' AS member FROM cashflow_view
    UNION ALL SELECT *, 'grade_bucket', coalesce(grade_bucket, 'Unassigned') FROM cashflow_view
    UNION ALL SELECT *, 'segment', segment_id FROM cashflow_view
)
SELECT
    book_id,
    date_trunc('quarter', month_key)::DATE AS quarter_start,
    drill_level,
    member,
    coalesce(sum(actual_cash_flow) FILTER (NOT is_forecast), 0)::DECIMAL(18, 2) AS actual_total,
    coalesce(sum(forecasted_cash_flow) FILTER (NOT is_forecast), 0)::DECIMAL(18, 2) AS fitted_total,
    coalesce(sum(forecast_error), 0)::DECIMAL(18, 2) AS error_total,
    coalesce(sum(forecasted_cash_flow) FILTER (is_forecast), 0)::DECIMAL(18, 2) AS forecast_total,
    count(*) FILTER (variance_driver LIKE 'Structural%') AS structural_months,
    count(*) FILTER (variance_driver LIKE 'Behavioral%') AS behavioral_months
FROM levels
GROUP BY 1, 2, 3, 4
