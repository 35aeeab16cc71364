WITH rules(field, low, high, fallback) AS (
    VALUES
        ('loan_amnt', 500, 40000, NULL), ('term_months', 36, 60, NULL), ('int_rate', 5, 31, NULL),
        ('installment', 10, 1500, NULL), ('grade', 1, 7, NULL), ('annual_inc', 10000, NULL, NULL),
        ('dti', 0, 100, NULL), ('fico_low', 300, 850, NULL), ('fico_high', 300, 850, NULL),
        ('open_acc', NULL, NULL, 8), ('revol_util', 0, 100, NULL), ('revol_bal', 0, NULL, NULL),
        ('pub_rec', NULL, NULL, 0), ('txn_count', 0, NULL, 15), ('mean_amount', 0, NULL, 500),
        ('std_amount', 0, NULL, 200), ('total_outflow', 0, NULL, 2000),
        ('total_inflow', 0, NULL, 2500), ('cashout_amount', 0, NULL, 300),
        ('closing_balance', NULL, NULL, 5000), ('mean_balance', 0, NULL, 5500),
        ('std_balance', 0, NULL, 800), ('distress_duration_6m', 0, 6, 1),
        ('balance_slope_3m', NULL, NULL, 100), ('txn_count_lag1', 0, NULL, 14),
        ('mom_change_pct', NULL, NULL, 2)
),
typed AS (
    SELECT DISTINCT application_id, field, trim(coalesce(entry, ''), ' ') AS written
    FROM loan_applications UNPIVOT INCLUDE NULLS (
        entry FOR field IN (COLUMNS(* EXCLUDE (application_id, submitted_at)))
    )
)
SELECT
    application_id,
    field,
    CASE
        WHEN written = '' THEN fallback
        WHEN field = 'grade' THEN list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], upper(written))
        WHEN field IN ('term_months', 'open_acc', 'pub_rec')
            AND NOT regexp_full_match(written, '[+-]?[0-9]+') THEN NULL
        WHEN regexp_full_match(written, '[0-9.eE+-]+') THEN try_cast(written AS DOUBLE)
    END AS number,
    written = '' AND fallback IS NOT NULL AS defaulted,
    NOT coalesce(
        isfinite(number) AND number BETWEEN coalesce(low, number) AND coalesce(high, number)
        AND (field <> 'term_months' OR number IN (36, 60)), false
    ) AS failed
FROM typed
JOIN rules USING (field)
