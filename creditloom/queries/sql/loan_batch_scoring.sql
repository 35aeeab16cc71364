-- uses: model_matrix
WITH RECURSIVE inputs AS (
    SELECT loan_id, feature, value
    FROM model_matrix UNPIVOT (
        value FOR feature IN (COLUMNS(* EXCLUDE (loan_id, split_name, issue_date, default_flag)))
    )
),
tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true)
    FROM serving_trees
),
visits(loan_id, tree_id, pos) AS (
    SELECT loan_id, tree_id, 0 FROM model_matrix, serving_trees
    UNION ALL
    SELECT loan_id, tree_id, if(value < threshold, yes_pos, no_pos)
    FROM visits
    JOIN tree_nodes USING (tree_id, pos)
    JOIN inputs USING (loan_id, feature)
)
SELECT
    loan_id, split_name, default_flag,
    sum(leaf_value) AS log_odds,
    1 / (1 + exp(-log_odds)) AS default_probability,
    CASE
        WHEN default_probability < 0.25 THEN 'Low'
        WHEN default_probability < 0.50 THEN 'Medium'
        WHEN default_probability < 0.75 THEN 'High'
        ELSE 'Very High'
    END AS risk_tier
FROM visits
JOIN tree_nodes USING (tree_id, pos)
JOIN model_matrix USING (loan_id)
GROUP BY loan_id, split_name, default_flag
