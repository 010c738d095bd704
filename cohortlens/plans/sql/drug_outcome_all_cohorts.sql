-- uses: exposure_outcome_rates
SELECT
    exposure_id AS cohort_definition_id,
    concept_name AS drug_cohort_definition_name,
    outcome_cohort_id AS condition_concept_id,
    outcome_cohort_id AS phenotype_cohort_definition_name,
    rates.* EXCLUDE (kind, exposure_id, outcome_cohort_id)
FROM exposure_outcome_rates AS rates
JOIN concept ON concept_id = exposure_id
WHERE kind = 'drug'
