WITH versions AS (
    SELECT * EXCLUDE (purpose, borrower_note) FROM loan_book
    UNION ALL BY NAME
    SELECT * FROM loan_revisions
)
SELECT
    *,
    CASE
        WHEN revision_id IS NULL THEN 'kept'
        WHEN loan_id IN (SELECT loan_id FROM loan_book) THEN 'updated'
        ELSE 'inserted'
    END AS change_type
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
