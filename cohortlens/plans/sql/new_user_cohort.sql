-- uses: first_exposure
SELECT
    drug_concept_id AS cohort_definition_id,
    person_id AS subject_id,
    index_date AS cohort_start_date,
    exposure_end AS cohort_end_date
FROM first_exposure
JOIN observation_period USING (person_id)
WHERE index_date BETWEEN observation_period_start_date + 365 AND observation_period_end_date
