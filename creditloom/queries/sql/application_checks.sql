-- uses: application_fields
SELECT
    application_id,
    NOT bool_or(failed) AS is_valid,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (failed), '') AS failed_fields,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (defaulted), '') AS defaulted_fields
FROM application_fields
GROUP BY application_id
