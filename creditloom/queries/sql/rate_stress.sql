-- uses: fact_predictions loan_features
WITH priced AS (
    SELECT * FROM loan_features
    SEMI JOIN fact_predictions USING (loan_id)
    WHERE int_rate IS NOT NULL AND term_months > 0 AND annual_inc > 0
),
stressed AS (
    SELECT
        bp::INT AS rate_change_bp,
        loan_amnt,
        greatest((int_rate + bp / 100) / 1200, 0) AS r,
        if(r = 0, loan_amnt / term_months, loan_amnt * r / (1 - pow(1 + r, -term_months)))
            > 0.40 * annual_inc / 12 AS breaches
    FROM generate_series(-200, 500, 25) AS changes(bp)
    LEFT JOIN priced ON true
),
counted AS (
    SELECT
        rate_change_bp,
        count(loan_amnt) AS loans,
        count(*) FILTER (breaches) AS breaching_loans,
        coalesce(sum(loan_amnt) FILTER (breaches), 0)::DECIMAL(18, 2) AS breaching_exposure,
        100 * breaching_loans / nullif(loans, 0) AS breach_pct
    FROM stressed
    GROUP BY rate_change_bp
)
SELECT
    *,
    breaching_loans - (SELECT breaching_loans FROM counted WHERE rate_change_bp = 0)
        AS added_breaches
FROM counted
