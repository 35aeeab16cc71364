-- uses: risk_scorecard
SELECT
    count(*) AS total_loans,
    coalesce(sum(loan_amnt), 0)::DECIMAL(18, 2) AS total_book_value,
    count(*) FILTER (actual_outcome = 1) AS total_defaults,
    100 * total_defaults / nullif(total_loans, 0) AS default_rate_pct,
    avg(default_probability) AS portfolio_avg_pd,
    count(*) FILTER (portfolio_at_risk_flag) AS at_risk_loans,
    coalesce(sum(loan_amnt) FILTER (portfolio_at_risk_flag), 0)::DECIMAL(18, 2) AS total_par_value,
    100 * total_par_value / nullif(total_book_value, 0) AS par_pct,
    count(*) FILTER (composite_risk_tier = 'Watch') AS watch_tier_loans,
    count(*) FILTER (watchlist_flag) AS watchlist_loans
FROM risk_scorecard
