SELECT DISTINCT year(observation_period_start_date)::INTEGER AS index_year
FROM observation_period
WHERE observation_period_start_date IS NOT NULL
