-- Each person in the stratum of each reported year that one of their periods touches.
-- uses: year_spine
SELECT DISTINCT
    person.person_id,
    years.index_year,
    concept.concept_name AS gender,
    (years.index_year::BIGINT - person.year_of_birth) // 10 AS age_decile
FROM year_spine AS years
JOIN observation_period AS period
    ON years.index_year BETWEEN year(observation_period_start_date) AND year(observation_period_end_date)
JOIN person ON person.person_id = period.person_id
JOIN concept ON concept.concept_id = person.gender_concept_id
