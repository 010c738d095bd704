SELECT
    cohort_definition_id,
    year(cohort_start_date)::INTEGER AS index_year,
    concept_name AS gender,
    (year(cohort_start_date) - year_of_birth) // 10 AS age_decile,
    count(DISTINCT subject_id) AS person_count
FROM cohort
JOIN person ON person_id = subject_id
JOIN concept ON concept_id = gender_concept_id
WHERE cohort_start_date IS NOT NULL
GROUP BY ALL
