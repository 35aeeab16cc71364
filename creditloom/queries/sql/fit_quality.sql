WITH history AS (
    SELECT DISTINCT *, actual_cash_flow - forecasted_cash_flow AS error
    FROM affiliate_forecasts
    WHERE NOT is_forecast
)
SELECT
    book_id,
    segment_id,
    count(*)::INT AS history_months,
    avg(abs(error)) AS mae,
    avg(100 * abs(error) / (abs(actual_cash_flow)::DOUBLE + 1e-9)) AS mape,
    avg(error) AS bias,
    (count(*) FILTER (error <= 0))::INT AS over_count,
    (count(*) FILTER (error > 0))::INT AS under_count
FROM history
GROUP BY book_id, segment_id
