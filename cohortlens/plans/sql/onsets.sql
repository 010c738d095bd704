-- The day on which each member entered each cohort.
SELECT cohort_definition_id, subject_id AS person_id, min(cohort_start_date) AS onset
FROM cohort
WHERE cohort_start_date IS NOT NULL
GROUP BY ALL
