-- uses: risk_scorecard
WITH placed AS (
    SELECT
        *,
        CASE
            WHEN grade IN ('A', 'B') THEN 'Grade_AB'
            WHEN grade IN ('C', 'D') THEN 'Grade_CD'
            ELSE 'Grade_EG'
        END AS grade_bucket,
        coalesce(region_name, 'Other') AS region,
        CASE
            WHEN annual_inc < 40000 THEN 'Low (<40K)'
            WHEN annual_inc < 75000 THEN 'Mid (40-75K)'
            WHEN annual_inc < 120000 THEN 'Upper-Mid (75-120K)'
            ELSE 'High (120K+)'
        END AS income_band,
        nullif(sum(loan_amnt) OVER (), 0) AS book_value
    FROM risk_scorecard
    LEFT JOIN state_regions USING (addr_state)
)
SELECT
    grade_bucket, region, income_band,
    grade_bucket || '_' || region AS segment_id,
    count(*) AS total_loans,
    count(*) FILTER (actual_outcome = 1) AS actual_defaults,
    count(*) FILTER (portfolio_at_risk_flag) AS at_risk_loans,
    count(*) FILTER (watchlist_flag) AS watchlist_loans,
    sum(loan_amnt)::DECIMAL(18, 2) AS total_exposure,
    avg(loan_amnt) AS avg_loan_size,
    sum(if(portfolio_at_risk_flag, loan_amnt, 0))::DECIMAL(18, 2) AS par_value,
    avg(default_probability) AS avg_default_probability,
    100 * actual_defaults / total_loans AS actual_default_rate_pct,
    avg(behavioral_stress_score) AS avg_behavioral_stress_score,
    avg(dti) AS avg_dti,
    avg(fico_mid) AS avg_fico,
    avg(interest_burden) AS avg_interest_burden,
    100 * total_exposure / book_value AS book_concentration_pct,
    100 * par_value / book_value AS par_concentration_pct,
    CASE
        WHEN par_concentration_pct >= 15 THEN 'CONCENTRATION RISK'
        WHEN par_concentration_pct >= 10 THEN 'ELEVATED CONCENTRATION'
        ELSE 'Normal'
    END AS concentration_flag,
    CASE
        WHEN avg_default_probability >= 0.50 THEN 'Critical'
        WHEN avg_default_probability >= 0.35 THEN 'High Risk'
        WHEN avg_default_probability >= 0.20 THEN 'Moderate Risk'
        ELSE 'Low Risk'
    END AS segment_risk_label,
    100 * at_risk_loans / total_loans AS at_risk_rate_pct
FROM placed
GROUP BY grade_bucket, region, income_band, book_value
ORDER BY par_value DESC, avg_default_probability DESC
