WITH history AS (
    SELECT DISTINCT
        *,
        100 * (actual_cash_flow - forecasted_cash_flow) / (abs(actual_cash_flow)::DOUBLE + 1e-9)
            AS error_pct
    FROM affiliate_forecasts
    WHERE NOT is_forecast
)
SELECT
    book_id,
    segment_id,
    (row_number() OVER (
        PARTITION BY book_id, segment_id ORDER BY abs(error_pct) DESC, month_key
    ))::INT AS error_rank,
    month_key, actual_cash_flow, forecasted_cash_flow, error_pct,
    if(actual_cash_flow > forecasted_cash_flow, 'Under', 'Over') AS direction
FROM history
WHERE error_pct IS NOT NULL
QUALIFY error_rank <= 5
