-- uses: stratified_incidence_all_cohorts, population_by_stratum
WITH standard AS (
    SELECT gender, age_decile, sum(total_count) AS standard_size FROM population_by_stratum GROUP BY ALL
),
weighted AS (
    SELECT
        *,
        coalesce(person_count, 0) AS people,
        standard_size / sum(standard_size) OVER (PARTITION BY cohort_definition_id, index_year) AS weight
    FROM stratified_incidence_all_cohorts
    JOIN standard USING (gender, age_decile)
)
SELECT
    cohort_definition_id,
    index_year,
    sum(people)::BIGINT AS cases,
    sum(total_count)::BIGINT AS population,
    1000 * cases / population AS crude_per_1000,
    1000 * sum(weight * people / total_count) AS standardized_per_1000,
    1000 * sqrt(sum(weight ** 2 * people / total_count ** 2)) AS standard_error
FROM weighted
GROUP BY cohort_definition_id, index_year
