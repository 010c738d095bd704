SELECT DISTINCT
    drug_era_id,
    cohort_start_date AS outcome_date,
    person_id,
    drug_concept_id,
    (cohort_start_date - drug_era_start_date)::INTEGER AS days_on_drug
FROM drug_era
JOIN cohort ON subject_id = person_id
WHERE cohort_definition_id = 1 AND drug_concept_id > 0
    AND cohort_start_date > drug_era_start_date AND cohort_start_date <= drug_era_end_date
