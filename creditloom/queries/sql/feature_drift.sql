-- uses: model_matrix
WITH observed AS (
    SELECT
        subject,
        if(split_name = 'test', year(issue_date)::INT, NULL) AS period,
        exact,
        round(exact, 6) AS value
    FROM model_matrix UNPIVOT (
        exact FOR subject IN (COLUMNS(* EXCLUDE (loan_id, split_name, issue_date, default_flag)))
    )
),
means AS (SELECT subject, period, avg(exact) AS mean FROM observed GROUP BY subject, period),
baseline AS (
    SELECT
        subject,
        value,
        count(*) OVER (PARTITION BY subject ORDER BY value) AS at_or_below,
        count(*) OVER (PARTITION BY subject) AS n
    FROM observed
    WHERE period IS NULL
),
edges AS (
    SELECT subject, list(edge) AS edges
    FROM (
        SELECT subject, min(value) AS edge
        FROM baseline, generate_series(1, 9) AS tenths(k)
        WHERE 10 * at_or_below >= k * n
        GROUP BY subject, k
    )
    GROUP BY subject
),
shares AS (
    SELECT
        subject, period, bin,
        count(*) AS loans,
        greatest(count(*) FILTER (own_bin = bin) / count(*), 0.0001) AS share
    FROM (
        SELECT subject, period, len(list_filter(edges, lambda edge: edge < value)) AS own_bin
        FROM observed
        JOIN edges USING (subject)
    ), generate_series(0, 9) AS bins(bin)
    GROUP BY subject, period, bin
),
stability AS (
    SELECT
        subject, a.period, a.loans,
        b.loans AS baseline_loans,
        sum((a.share - b.share) * ln(a.share / b.share)) AS psi
    FROM shares AS a
    JOIN shares AS b USING (subject, bin)
    WHERE a.period IS NOT NULL AND b.period IS NULL
    GROUP BY ALL
)
SELECT
    subject AS feature, period AS issue_year, loans, train.mean AS train_mean,
    means.mean AS year_mean, psi
FROM stability
JOIN means USING (subject, period)
JOIN (SELECT subject, mean FROM means WHERE period IS NULL) AS train USING (subject)
