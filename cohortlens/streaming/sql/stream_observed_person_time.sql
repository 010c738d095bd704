-- uses: observation_period_upsert
SELECT
    year(observation_period_start_date)::INTEGER AS start_year,
    year(observation_period_end_date)::INTEGER AS end_year,
    count(*) AS periods,
    sum(4 * (observation_period_end_date - observation_period_start_date) // 1461)::BIGINT AS person_years
FROM observation_period_upsert
WHERE observation_period_start_date IS NOT NULL AND observation_period_end_date IS NOT NULL
GROUP BY ALL
