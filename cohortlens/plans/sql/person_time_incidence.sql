-- uses: span_years_by_cohort
SELECT
    cohort_definition_id, index_year, gender, age_decile,
    count(*) FILTER (onset <= last_day) AS cases,
    sum(least(onset, last_day) - first_day + 1)::BIGINT AS person_days,
    36525000 * cases / person_days AS rate_per_100k
FROM span_years_by_cohort
WHERE onset IS NULL OR onset >= first_day
GROUP BY cohort_definition_id, index_year, gender, age_decile
