-- uses: fact_features
WITH customers AS (
    SELECT
        customer_id,
        avg(mean_balance) AS mean_balance,
        sum(txn_count)::BIGINT AS total_txn,
        avg(distress_duration_6m) AS mean_distress
    FROM fact_features
    GROUP BY customer_id
),
quartiles AS (
    SELECT if(count(*) >= 4, quantile_cont(mean_balance, [0.25, 0.5, 0.75]), [1, 2, 3]) AS edges
    FROM customers
    WHERE mean_balance > 0
)
SELECT
    customers.*,
    CASE
        WHEN mean_balance <= edges[1] THEN 'Q1'
        WHEN mean_balance <= edges[2] THEN 'Q2'
        WHEN mean_balance <= edges[3] THEN 'Q3'
        ELSE 'Q4'
    END AS income_tier,
    CASE WHEN mean_distress <= 1 THEN 'Low' WHEN mean_distress <= 3 THEN 'Medium' ELSE 'High' END
        AS risk_tier,
    income_tier || '_' || risk_tier AS cohort
FROM customers, quartiles
