-- uses: loans_clean
SELECT model_name, score, scored_at, loans_clean.*
FROM loan_scores
JOIN loans_clean USING (loan_id)
WHERE score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_name, loan_id ORDER BY scored_at DESC, score DESC) = 1
