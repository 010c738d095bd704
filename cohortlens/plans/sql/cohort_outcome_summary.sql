-- uses: exposure_outcome_rates
SELECT exposure_id AS target_cohort_id, * EXCLUDE (kind, exposure_id)
FROM exposure_outcome_rates
WHERE kind = 'cohort' AND exposure_id <> outcome_cohort_id
