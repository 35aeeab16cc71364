-- uses: loans_clean model_matrix
SELECT
    splits.split_name,
    count(m.loan_id) AS loans,
    count(*) FILTER (m.default_flag = 1) AS defaults,
    defaults / nullif(loans, 0) AS default_rate,
    (loans - defaults) / nullif(defaults, 0) AS positive_weight,
    count(c.loan_id) - loans AS dropped_loans
FROM (VALUES ('train'), ('test')) AS splits(split_name)
LEFT JOIN loans_clean AS c ON splits.split_name = if(c.issue_year <= 2015, 'train', 'test')
LEFT JOIN model_matrix AS m ON m.loan_id = c.loan_id
GROUP BY splits.split_name
