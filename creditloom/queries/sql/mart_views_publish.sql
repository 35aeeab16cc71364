-- uses: risk_scorecard cashflow_view anomaly_view segment_risk
WITH counted(view_name, row_count, flagged_rows) AS (
    SELECT 'vw_customer_risk_scorecard', count(*), count(*) FILTER (watchlist_flag)
    FROM risk_scorecard
    UNION ALL
    SELECT 'vw_portfolio_cashflow_forecast', count(*), count(*) FILTER (cash_flow_status = 'Deficit')
    FROM cashflow_view
    UNION ALL
    SELECT 'vw_anomaly_detection', count(*), count(*) FILTER (watchlist_flag)
    FROM anomaly_view
    UNION ALL
    SELECT 'vw_segment_risk_decomposition', count(*),
        count(*) FILTER (segment_risk_label = 'Critical')
    FROM segment_risk
)
SELECT *, if(row_count > 0, 'ok', 'zero rows') AS status FROM counted
