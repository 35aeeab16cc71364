-- uses: current_scores
SELECT DISTINCT
    model_name,
    score AS threshold,
    (sum(default_flag) OVER flagged)::BIGINT AS true_positives,
    (sum(1 - default_flag) OVER flagged)::BIGINT AS false_positives,
    true_positives / nullif(sum(default_flag) OVER model, 0) AS tpr,
    false_positives / nullif(sum(1 - default_flag) OVER model, 0) AS fpr
FROM current_scores
WHERE issue_year >= 2016
WINDOW model AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY score DESC)
