-- uses: observation_period_upsert
WITH periods AS (
    SELECT false AS is_after, * FROM observation_period
    UNION ALL BY NAME
    SELECT true AS is_after, * FROM observation_period_upsert
),
years AS (
    SELECT DISTINCT is_after, year(observation_period_start_date)::INTEGER AS index_year FROM periods
),
person_years AS (
    SELECT person_id, index_year, bool_or(NOT is_after) AS was_in, bool_or(is_after) AS is_in
    FROM periods
    JOIN years USING (is_after)
    WHERE index_year BETWEEN year(observation_period_start_date) AND year(observation_period_end_date)
    GROUP BY ALL
)
SELECT
    index_year,
    concept_name AS gender,
    (index_year::BIGINT - year_of_birth) // 10 AS age_decile,
    count(*) FILTER (was_in) AS total_before,
    count(*) FILTER (is_in) AS total_after,
    count(*) FILTER (is_in AND NOT was_in) AS people_added,
    count(*) FILTER (was_in AND NOT is_in) AS people_removed
FROM person_years
JOIN person USING (person_id)
JOIN concept ON concept_id = gender_concept_id
GROUP BY ALL
