SELECT
    subject_id AS person_id,
    cohort_definition_id AS condition_concept_id,
    min(cohort_start_date) AS condition_start_date
FROM cohort
GROUP BY ALL
