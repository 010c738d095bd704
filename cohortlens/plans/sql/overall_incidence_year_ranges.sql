-- uses: period_whole_years
WITH totals AS (
    SELECT
        year_start,
        year_end,
        (
            SELECT count(DISTINCT subject_id)
            FROM cohort
            WHERE cohort_definition_id = 1
                AND (year_start IS NULL OR year(cohort_start_date) >= year_start)
                AND (year_end IS NULL OR year(cohort_start_date) <= year_end)
        ) AS person_count,
        (
            SELECT sum(whole_years)::BIGINT
            FROM period_whole_years
            WHERE (year_start IS NULL OR start_year >= year_start) AND (year_end IS NULL OR end_year <= year_end)
        ) AS person_years
    FROM (VALUES (2008, 2011), (2012, 2015), (2016, 2019), (2020, 2023), (NULL, 2015), (2016, NULL))
        AS ranges (year_start, year_end)
)
SELECT *, 100000 * person_count / nullif(person_years, 0) AS incidence_per_100k_years
FROM totals
