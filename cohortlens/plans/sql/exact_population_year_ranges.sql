-- The counts that approx_population_year_ranges estimates.
-- uses: cohort_ids
WITH ranges AS (
    SELECT a.range AS year_start, b.range AS year_end
    FROM range(2008, 2024) AS a
    JOIN range(2008, 2024) AS b ON a.range <= b.range
),
observed AS (
    SELECT year_start, year_end, count(DISTINCT person_id) AS total_count
    FROM ranges
    LEFT JOIN (FROM observation_period WHERE year(observation_period_start_date) <= year(observation_period_end_date))
        ON year(observation_period_start_date) <= year_end AND year(observation_period_end_date) >= year_start
    GROUP BY ALL
)
SELECT grid.*, count(DISTINCT subject_id) AS person_count
FROM (FROM cohort_ids, observed) AS grid
LEFT JOIN cohort
    ON cohort.cohort_definition_id = grid.cohort_definition_id
    AND year(cohort_start_date) BETWEEN year_start AND year_end
GROUP BY ALL
