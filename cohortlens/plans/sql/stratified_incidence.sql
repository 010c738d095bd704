-- uses: population_by_stratum, cases_by_stratum
SELECT index_year, gender, age_decile, person_count, total_count, person_count / total_count AS incidence
FROM population_by_stratum
LEFT JOIN (FROM cases_by_stratum WHERE cohort_definition_id = 1) USING (index_year, gender, age_decile)
