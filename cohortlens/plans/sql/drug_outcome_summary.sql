-- uses: drug_outcome_all_cohorts
SELECT * FROM drug_outcome_all_cohorts WHERE condition_concept_id = 1
