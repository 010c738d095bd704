-- uses: period_whole_years, observation_spans, observed_starts
WITH totals AS (
    SELECT
        cohort_definition_id,
        count(DISTINCT subject_id) AS person_count,
        (SELECT sum(whole_years)::BIGINT FROM period_whole_years) AS person_years,
        (
            SELECT count(DISTINCT person_id)
            FROM observed_starts
            WHERE observed_starts.cohort_definition_id = cohort.cohort_definition_id
        ) AS observed_cases,
        (SELECT coalesce(sum(span_days), 0)::BIGINT FROM observation_spans) AS observed_days
    FROM cohort
    GROUP BY cohort_definition_id
)
SELECT
    cohort_definition_id,
    person_count,
    person_years,
    100000 * person_count / nullif(person_years, 0) AS incidence_per_100k_years,
    observed_cases,
    observed_days,
    36525000 * observed_cases / nullif(observed_days, 0) AS observed_rate_per_100k
FROM totals
