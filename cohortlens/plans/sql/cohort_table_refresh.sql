-- uses: cohort_file_import
WITH uploaded AS (
    SELECT DISTINCT cohort_definition_id, subject_id, cohort_start_date, cohort_end_date
    FROM cohort_file_import
    WHERE status = 'ok'
)
SELECT *, 'upload' AS origin FROM uploaded
UNION ALL
SELECT cohort_definition_id, subject_id, cohort_start_date, cohort_end_date, 'kept'
FROM cohort
WHERE cohort_definition_id NOT IN (SELECT cohort_definition_id FROM uploaded)
