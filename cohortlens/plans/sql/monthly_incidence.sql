-- uses: observation_spans, observed_starts, cohort_ids
WITH observed AS (
    SELECT range::DATE AS month_start, count(DISTINCT person_id) AS total_count
    FROM range(DATE '2008-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)
    JOIN observation_spans ON span_start <= last_day(range) AND span_end >= range
    GROUP BY ALL
),
cases AS (
    SELECT
        cohort_definition_id,
        date_trunc('month', cohort_start_date)::DATE AS month_start,
        count(DISTINCT person_id) AS people
    FROM observed_starts
    GROUP BY ALL
)
SELECT
    cohort_definition_id,
    month_start,
    coalesce(people, 0) AS person_count,
    total_count,
    1000 * person_count / total_count AS incidence_per_1000,
    1000 * sum(person_count) OVER last_twelve / sum(total_count) OVER last_twelve AS trailing_per_1000
FROM (FROM cohort_ids, observed)
LEFT JOIN cases USING (cohort_definition_id, month_start)
WINDOW last_twelve AS (PARTITION BY cohort_definition_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
