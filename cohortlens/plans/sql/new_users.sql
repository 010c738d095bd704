-- Each new user of each drug once.
-- uses: new_user_cohort
SELECT DISTINCT cohort_definition_id AS drug_concept_id, subject_id AS person_id, cohort_start_date AS index_date
FROM new_user_cohort
