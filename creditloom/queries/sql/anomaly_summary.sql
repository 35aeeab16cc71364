-- uses: anomaly_view fact_predictions
WITH loans AS (
    SELECT
        coalesce(anomaly_type, 'All') AS kind, loan_id, customer_id, loan_amnt,
        count(*) AS months,
        bool_or(watchlist_flag) AS watched
    FROM anomaly_view
    GROUP BY ROLLUP (anomaly_type), loan_id, customer_id, loan_amnt
)
SELECT
    kind AS anomaly_type,
    coalesce(sum(months), 0)::BIGINT AS alerts,
    count(loan_id) AS flagged_loans,
    count(DISTINCT customer_id) AS flagged_customers,
    coalesce(sum(loan_amnt), 0)::DECIMAL(18, 2) AS flagged_exposure,
    count(*) FILTER (watched) AS watchlist_loans,
    100 * count(loan_id) / (SELECT nullif(count(*), 0) FROM fact_predictions) AS flag_rate_pct
FROM loans
FULL JOIN (SELECT 'All' AS kind) USING (kind)
GROUP BY kind
