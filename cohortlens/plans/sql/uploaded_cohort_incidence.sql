-- uses: cohort_file_import, population_by_stratum
WITH uploaded AS (
    SELECT DISTINCT cohort_definition_id FROM cohort_file_import WHERE status = 'ok'
),
cases AS (
    SELECT
        cohort_definition_id,
        year(cohort_start_date)::INTEGER AS index_year,
        concept_name AS gender,
        (year(cohort_start_date) - year_of_birth) // 10 AS age_decile,
        count(DISTINCT subject_id) AS person_count
    FROM cohort_file_import
    JOIN person ON person_id = subject_id
    JOIN concept ON concept_id = gender_concept_id
    GROUP BY ALL
)
SELECT
    cohort_definition_id, index_year, gender, age_decile, person_count, total_count,
    person_count / total_count AS incidence
FROM (FROM uploaded, population_by_stratum)
LEFT JOIN cases USING (cohort_definition_id, index_year, gender, age_decile)
