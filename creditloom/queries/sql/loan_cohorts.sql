-- uses: loans_clean
WITH capped AS (
    SELECT
        loan_id,
        coalesce(grade_encoded, 4) AS grade,
        least(annual_inc::DOUBLE, quantile_cont(annual_inc::DOUBLE, 0.99) OVER ()) AS income
    FROM loans_clean
),
quartiles AS (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) AS edges FROM capped)
SELECT
    loan_id,
    CASE
        WHEN income <= edges[1] THEN 'Q1'
        WHEN income <= edges[2] THEN 'Q2'
        WHEN income <= edges[3] THEN 'Q3'
        ELSE 'Q4'
    END AS income_tier,
    CASE WHEN grade <= 2 THEN 'Low' WHEN grade <= 4 THEN 'Medium' ELSE 'High' END AS risk_tier,
    income_tier || '_' || risk_tier AS cohort
FROM capped, quartiles
