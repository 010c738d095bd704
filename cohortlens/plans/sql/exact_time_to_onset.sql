-- The days, in order, that approx_time_to_onset summarizes.
-- uses: time_at_risk_by_outcome
SELECT drug_concept_id, outcome_cohort_id, list(itt_days ORDER BY itt_days) AS days
FROM time_at_risk_by_outcome
WHERE itt_case
GROUP BY ALL
