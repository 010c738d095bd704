-- uses: span_years, cohort_ids
WITH seen AS (
    SELECT
        years.*,
        subject_id,
        make_date(index_year, 7, 1) AS midyear,
        midyear BETWEEN cohort_start_date AND greatest(cohort_start_date, cohort_end_date) AS ill_at_midyear
    FROM (FROM span_years, cohort_ids) AS years
    LEFT JOIN cohort
        ON cohort.cohort_definition_id = years.cohort_definition_id AND subject_id = person_id
        AND cohort_start_date <= last_day AND greatest(cohort_start_date, cohort_end_date) >= first_day
)
SELECT
    cohort_definition_id,
    index_year,
    count(DISTINCT person_id) AS observed,
    count(DISTINCT subject_id) AS prevalent,
    prevalent / observed AS period_prevalence,
    count(DISTINCT person_id) FILTER (midyear BETWEEN first_day AND last_day) AS midyear_observed,
    count(DISTINCT subject_id) FILTER (midyear BETWEEN first_day AND last_day AND ill_at_midyear) AS midyear_prevalent,
    midyear_prevalent / nullif(midyear_observed, 0) AS point_prevalence
FROM seen
GROUP BY cohort_definition_id, index_year
