-- uses: ledger_clean loans_clean
WITH entries AS (SELECT DISTINCT txn_id, amount, is_fraud FROM ledger_entries),
loans AS (SELECT DISTINCT loan_id, loan_amnt, loan_status FROM loan_book),
funnel(source, "checkpoint", row_count, amount_total, default_rate) AS (
    SELECT 'ledger', 'raw', count(*), sum(amount), NULL FROM ledger_entries
    UNION ALL SELECT 'ledger', 'distinct', count(*), sum(amount), NULL FROM entries
    UNION ALL SELECT 'ledger', 'not_fraud', count(*), sum(amount), NULL FROM entries
    WHERE is_fraud = 0
    UNION ALL SELECT 'ledger', 'written', count(*), sum(amount), NULL FROM ledger_clean
    UNION ALL SELECT 'loans', 'raw', count(*), sum(loan_amnt), NULL FROM loan_book
    UNION ALL SELECT 'loans', 'distinct', count(*), sum(loan_amnt), NULL FROM loans
    UNION ALL SELECT 'loans', 'resolved', count(*), sum(loan_amnt), NULL FROM loans
    WHERE loan_status IN (
        'Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off',
        'Fully Paid', 'Does not meet the credit policy. Status:Fully Paid'
    )
    UNION ALL SELECT 'loans', 'written', count(*), sum(loan_amnt), avg(default_flag)
    FROM loans_clean
)
SELECT * REPLACE (coalesce(amount_total, 0)::DECIMAL(18, 2) AS amount_total) FROM funnel
