-- Each drug's rate with its standard error by the delta method, which bootstrap limits approach.
-- uses: time_at_risk
WITH users AS (
    SELECT *, count_if(itt_case) OVER drug / sum(itt_days) OVER drug AS daily_rate
    FROM time_at_risk
    WINDOW drug AS (PARTITION BY drug_concept_id)
)
SELECT
    drug_concept_id,
    365250 * any_value(daily_rate) AS rate,
    365250 * sqrt(sum((itt_case::INTEGER - daily_rate * itt_days) ** 2)) / sum(itt_days) AS error
FROM users
GROUP BY drug_concept_id
HAVING bool_or(itt_case)
