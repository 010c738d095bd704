-- The span years of people with a known stratum, once for each cohort, with the person's onset in it.
-- uses: span_years, cohort_ids, onsets
SELECT
    cohort_definition_id,
    index_year,
    concept_name AS gender,
    (index_year::BIGINT - year_of_birth) // 10 AS age_decile,
    person_id, first_day, last_day, onset
FROM (FROM span_years, cohort_ids)
JOIN person USING (person_id)
JOIN concept ON concept_id = gender_concept_id
LEFT JOIN onsets USING (cohort_definition_id, person_id)
WHERE concept_name IS NOT NULL AND year_of_birth IS NOT NULL
