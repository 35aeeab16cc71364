-- uses: current_scores
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (model ORDER BY score DESC, loan_id) - 1 AS i,
        count(*) OVER model AS n,
        sum(default_flag) OVER model AS all_defaults
    FROM current_scores
    WHERE issue_year >= 2016
    WINDOW model AS (PARTITION BY model_name)
),
placed AS (
    SELECT *, if(n = 1, 1, greatest(1, ceil(10 * i / greatest(n - 1, 1))))::INT AS decile_no
    FROM ranked
)
SELECT
    model_name,
    decile_no,
    'D' || decile_no AS decile,
    count(*) AS total,
    sum(default_flag)::BIGINT AS defaults,
    avg(score) AS mean_score,
    defaults / total AS default_rate,
    100 * sum(defaults) OVER (PARTITION BY model_name ORDER BY decile_no) / nullif(all_defaults, 0)
        AS cum_defaults_pct,
    default_rate / (all_defaults / n + 1e-9) AS lift
FROM placed
GROUP BY model_name, decile_no, n, all_defaults
