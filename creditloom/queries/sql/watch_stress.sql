-- uses: risk_scorecard customer_behavior
WITH loans AS (
    SELECT loan_amnt, default_probability, composite_risk_tier, avg_behavioral_risk_score AS r
    FROM risk_scorecard
    LEFT JOIN account_links USING (loan_id)
    LEFT JOIN customer_behavior USING (customer_id)
),
stressed AS (
    SELECT
        pct::INT AS shock_pct,
        loan_amnt,
        0.60 * default_probability + 0.40 * least(coalesce(r, 0) * (1 + pct / 100), 1)
            >= 0.60 - 1e-9 AS watched,
        watched AND composite_risk_tier <> 'Watch' AS added
    FROM generate_series(0, 50, 5) AS shocks(pct)
    LEFT JOIN loans ON true
)
SELECT
    shock_pct,
    count(loan_amnt) AS loans,
    count(*) FILTER (watched) AS watch_loans,
    count(*) FILTER (added) AS added_watch_loans,
    coalesce(sum(loan_amnt) FILTER (added), 0)::DECIMAL(18, 2) AS added_exposure
FROM stressed
GROUP BY shock_pct
