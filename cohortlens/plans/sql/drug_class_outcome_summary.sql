-- uses: exposure_outcome_rates
SELECT
    exposure_id AS class_concept_id,
    concept_name AS class_name,
    rates.* EXCLUDE (kind, exposure_id, outcome_cohort_id)
FROM exposure_outcome_rates AS rates
JOIN concept ON concept_id = exposure_id
WHERE kind = 'class'
