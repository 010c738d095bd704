-- Each period that has both dates, with its completed years.
SELECT
    year(observation_period_start_date) AS start_year,
    year(observation_period_end_date) AS end_year,
    4 * (observation_period_end_date - observation_period_start_date) // 1461 AS whole_years
FROM observation_period
WHERE observation_period_start_date IS NOT NULL AND observation_period_end_date IS NOT NULL
