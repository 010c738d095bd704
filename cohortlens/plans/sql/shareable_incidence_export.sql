-- uses: stratified_incidence_all_cohorts
WITH judged AS (
    SELECT *, coalesce(person_count, 0) AS cases, total_count < 5 OR cases BETWEEN 1 AND 4 AS suppressed
    FROM stratified_incidence_all_cohorts
    WHERE gender IS NOT NULL AND age_decile IS NOT NULL
)
SELECT
    cohort_definition_id, index_year, gender, age_decile,
    CASE WHEN NOT suppressed THEN cases END AS person_count,
    CASE WHEN total_count >= 5 THEN total_count END AS total_count,
    CASE WHEN NOT suppressed THEN cases / total_count END AS incidence,
    suppressed
FROM judged
