-- uses: population_by_stratum, observed_person_years
SELECT
    cohort_definition_id,
    CASE
        WHEN case_year IS NULL THEN 'undated'
        WHEN person.person_id IS NULL THEN 'unknown_person'
        WHEN concept_id IS NULL THEN 'unknown_gender'
        WHEN concept_name IS NULL OR year_of_birth IS NULL THEN 'null_stratum'
        WHEN reported_year IS NULL THEN 'year_not_reported'
        WHEN total_count IS NULL THEN 'no_population'
        WHEN own.person_id IS NULL THEN 'counted_unobserved'
        ELSE 'counted'
    END AS fate,
    count(*) AS cases
FROM (SELECT DISTINCT cohort_definition_id, subject_id, year(cohort_start_date) AS case_year FROM cohort)
LEFT JOIN person ON person.person_id = subject_id
LEFT JOIN concept ON concept_id = gender_concept_id
LEFT JOIN (SELECT DISTINCT year(observation_period_start_date) AS reported_year FROM observation_period)
    ON reported_year = case_year
LEFT JOIN population_by_stratum AS population
    ON population.index_year = case_year
    AND population.gender = concept_name
    AND population.age_decile = (case_year - year_of_birth) // 10
LEFT JOIN observed_person_years AS own ON own.person_id = subject_id AND own.index_year = case_year
GROUP BY ALL
