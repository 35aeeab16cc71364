-- uses: master_features
WITH latest AS (
    SELECT
        loan_id,
        if(year(issue_date) <= 2015, 'train', 'test') AS split_name,
        * EXCLUDE (loan_id, month_key, customer_id)
    FROM master_features
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY month_key DESC) = 1
)
SELECT * FROM latest WHERE COLUMNS(*) IS NOT NULL
