-- uses: current_scores roc_curve decile_table
WITH ranked AS (
    SELECT
        model_name,
        default_flag,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM current_scores
    WHERE issue_year >= 2016
),
areas AS (
    SELECT
        model_name,
        count(*) AS loans,
        sum(default_flag)::BIGINT AS defaults,
        (sum(mid_rank * default_flag) - defaults * (defaults + 1) / 2)
            / nullif(defaults * (loans - defaults), 0) AS auc_roc,
        2 * auc_roc - 1 AS gini
    FROM ranked
    GROUP BY model_name
),
gaps AS (
    SELECT DISTINCT ON (model_name) model_name, abs(tpr - fpr) AS ks_stat, threshold AS ks_threshold
    FROM roc_curve
    WHERE tpr - fpr IS NOT NULL
    ORDER BY round(abs(tpr - fpr), 13) DESC, threshold DESC
),
tops AS (
    SELECT model_name, arg_min(lift, decile_no) AS top10_lift, sum(defaults) / sum(total) AS rate
    FROM decile_table
    WHERE decile_no <= 2
    GROUP BY model_name
)
SELECT * EXCLUDE (rate), rate / (defaults / loans + 1e-9) AS top20_lift
FROM areas
LEFT JOIN gaps USING (model_name)
JOIN tops USING (model_name)
