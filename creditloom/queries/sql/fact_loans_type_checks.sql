-- uses: loan_features
WITH numbers AS (
    SELECT loan_id, unnest([
        ('loan_amnt', loan_amnt::DOUBLE, 12, 2), ('monthly_income', monthly_income, 12, 2),
        ('installment', installment, 10, 2), ('annual_inc', annual_inc, 14, 2),
        ('revol_bal', revol_bal, 14, 2), ('int_rate', int_rate, 6, 3), ('dti', dti, 8, 3),
        ('revol_util', revol_util, 8, 3), ('fico_mid', fico_mid, 6, 1),
        ('loan_to_income', loan_to_income, 10, 6), ('interest_burden', interest_burden, 10, 6)
    ]) AS field
    FROM loan_features
),
texts AS (
    SELECT loan_id, unnest([
        ('grade', grade, 2), ('sub_grade', sub_grade, 3), ('addr_state', addr_state, 5)
    ]) AS field
    FROM loan_features
)
SELECT loan_id, field[1] AS column_name, 'overflow' AS problem
FROM numbers
WHERE abs(round(field[2], field[4])) >= 10 ** (field[3] - field[4])
UNION ALL
SELECT loan_id, field[1], 'too long' FROM texts WHERE length(field[2]) > field[3]
