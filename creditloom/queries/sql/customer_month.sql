-- uses: ledger_clean
WITH months AS (
    SELECT
        customer_id,
        month_key,
        count(amount) AS txn_count,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount,
        coalesce(avg(amount), 0) AS mean_amount,
        coalesce(stddev_samp(amount), 0) AS std_amount,
        coalesce(sum(amount) FILTER (
            transaction_type IN ('CASH_OUT', 'TRANSFER', 'DEBIT', 'PAYMENT')
        ), 0)::DECIMAL(18, 2) AS total_outflow,
        coalesce(sum(amount) FILTER (transaction_type = 'CASH_IN'), 0)::DECIMAL(18, 2)
            AS total_inflow,
        coalesce(sum(amount) FILTER (transaction_type = 'CASH_OUT'), 0)::DECIMAL(18, 2)
            AS cashout_amount,
        coalesce(last(balance_after ORDER BY transaction_date, txn_id) FILTER (
            balance_after IS NOT NULL
        ), 0)::DECIMAL(18, 2) AS closing_balance,
        coalesce(avg(balance_after), 0) AS mean_balance,
        coalesce(stddev_samp(balance_after), 0) AS std_balance,
        count(balance_after) > 0 AS has_balance
    FROM ledger_clean
    GROUP BY customer_id, month_key
)
SELECT
    * EXCLUDE (has_balance),
    greatest(-100, least(100, std_amount / (abs(mean_amount) + 1e-9))) AS cv_amount,
    greatest(-100, least(100, total_outflow / (total_inflow::DOUBLE + 1e-9)))
        AS withdrawal_deposit_ratio,
    greatest(-100, least(100, cashout_amount / (abs(total_amount)::DOUBLE + 1e-9)))
        AS cashout_proportion,
    if(has_balance, greatest(-100, least(100, total_outflow / (abs(mean_balance) + 1e-9))), 0)
        AS max_withdrawal_to_balance,
    ((closing_balance * 10)::DOUBLE < mean_balance)::INT AS overdraft_flag,
    (total_outflow > total_inflow)::INT AS distress_flag
FROM months
