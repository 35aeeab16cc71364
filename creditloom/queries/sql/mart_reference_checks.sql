-- uses: loan_features fact_features dim_customer dim_segment fact_predictions
WITH checked(check_name, value, has_partner) AS (
    SELECT 'loan_month', issue_date::TEXT, issue_year BETWEEN 2007 AND 2019 FROM loan_features
    UNION ALL
    SELECT 'feature_month', month_key::TEXT, year(month_key) BETWEEN 2007 AND 2019
    FROM fact_features
    UNION ALL
    SELECT 'forecast_segment', segment_id, segment_id IN (SELECT segment_id FROM dim_segment)
    FROM (SELECT DISTINCT * FROM affiliate_forecasts)
    UNION ALL
    SELECT 'customer_features', customer_id, customer_id IN (SELECT customer_id FROM fact_features)
    FROM dim_customer
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'loan_prediction', loan_id::TEXT, loan_id IN (SELECT loan_id FROM fact_predictions)
    FROM loan_features
    WHERE issue_year >= 2016
)
SELECT
    check_name,
    count(value) AS checked_rows,
    count(value) FILTER (NOT has_partner) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT has_partner) AS orphan_values
FROM unnest([
    'loan_month', 'feature_month', 'forecast_segment', 'customer_features', 'loan_prediction'
]) AS checks(check_name)
LEFT JOIN checked USING (check_name)
GROUP BY check_name
