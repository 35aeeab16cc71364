-- uses: loans_clean customer_month
WITH velocities AS (
    SELECT customer_id, arg_max(txn_count, month_key) AS txn_count
    FROM customer_month
    GROUP BY customer_id
),
placed AS (
    SELECT
        *,
        CASE
            WHEN grade IN ('A', 'B') THEN 'Grade_AB'
            WHEN grade IN ('C', 'D') THEN 'Grade_CD'
            ELSE 'Grade_EG'
        END AS grade_bucket,
        coalesce(region_name, 'Other') AS region
    FROM loans_clean
    LEFT JOIN state_regions USING (addr_state)
    LEFT JOIN account_links USING (loan_id)
    LEFT JOIN velocities USING (customer_id)
)
SELECT
    grade_bucket || '_' || region AS segment_id,
    issue_date AS month_key,
    grade_bucket,
    region,
    count(*) AS loan_count,
    coalesce(sum(installment), 0)::DECIMAL(18, 2) AS total_repayments,
    sum(loan_amnt)::DECIMAL(18, 2) AS total_disbursements,
    (total_repayments - total_disbursements)::DECIMAL(18, 2) AS net_cash_flow,
    avg(coalesce(txn_count, 0)) AS avg_txn_velocity
FROM placed
GROUP BY grade_bucket, region, issue_date
