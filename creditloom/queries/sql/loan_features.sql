-- uses: loans_clean
WITH filled AS (
    SELECT * REPLACE (coalesce(revol_util, median(revol_util) OVER ()) AS revol_util)
    FROM loans_clean
)
SELECT
    loan_id, loan_amnt,
    try_cast(regexp_extract(term, '[0-9]+') AS INT) AS term_months,
    int_rate, installment, grade, grade_encoded, sub_grade, annual_inc,
    annual_inc::DOUBLE / 12 AS monthly_income,
    loan_status, default_flag, dti, issue_date, issue_year, issue_month, addr_state,
    (fico_range_low + fico_range_high) / 2 AS fico_mid,
    open_acc, pub_rec,
    coalesce(pub_rec > 0, false)::INT AS has_pub_rec,
    revol_util, revol_bal,
    coalesce(revol_util > 75, false)::INT AS high_revol_util_flag,
    loan_amnt / (annual_inc::DOUBLE + 1e-9) AS loan_to_income,
    installment / (monthly_income + 1e-9) AS interest_burden
FROM filled
