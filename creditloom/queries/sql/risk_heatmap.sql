-- uses: fact_predictions
SELECT
    grade,
    coalesce(addr_state, 'Unknown') AS addr_state,
    count(*) AS loans,
    sum(loan_amnt)::DECIMAL(18, 2) AS exposure,
    avg(default_probability) AS avg_default_probability
FROM fact_predictions
GROUP BY 1, 2
