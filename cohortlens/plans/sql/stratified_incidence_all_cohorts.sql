-- uses: cohort_ids, population_by_stratum, cases_by_stratum
SELECT
    cohort_definition_id, index_year, gender, age_decile, person_count, total_count,
    person_count / total_count AS incidence
FROM (FROM cohort_ids, population_by_stratum)
LEFT JOIN cases_by_stratum USING (cohort_definition_id, index_year, gender, age_decile)
