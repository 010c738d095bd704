-- uses: span_years_by_cohort
SELECT
    cohort_definition_id, index_year, gender, age_decile,
    count(DISTINCT person_id) AS susceptible,
    count(*) FILTER (onset BETWEEN first_day AND last_day) AS new_cases,
    new_cases / susceptible AS incidence
FROM span_years_by_cohort
WHERE onset IS NULL OR year(onset) >= index_year
GROUP BY cohort_definition_id, index_year, gender, age_decile
