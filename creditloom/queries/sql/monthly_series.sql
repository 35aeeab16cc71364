-- uses: segment_cashflow
WITH calendar AS (
    SELECT
        segment_id,
        unnest(generate_series(min(month_key), max(month_key), INTERVAL 1 MONTH))::DATE AS month_key
    FROM segment_cashflow
    GROUP BY segment_id
)
SELECT
    calendar.*,
    calendar.month_key <> known.month_key AS is_gap,
    if(is_gap, 0, known.net_cash_flow)::DECIMAL(18, 2) AS net_cash_flow,
    avg_txn_velocity,
    total_disbursements
FROM calendar
ASOF JOIN segment_cashflow AS known
    ON calendar.segment_id = known.segment_id AND calendar.month_key >= known.month_key
