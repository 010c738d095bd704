-- Intention-to-treat follow-up of each new user with each cohort in turn as the outcome.
-- uses: followed_users, onsets, cohort_ids
SELECT
    drug_concept_id,
    cohort_definition_id AS outcome_cohort_id,
    person_id,
    index_date,
    coalesce(onset <= observation_end, false) AS itt_case,
    if(itt_case, onset, observation_end) - index_date AS itt_days
FROM (FROM followed_users, cohort_ids)
LEFT JOIN onsets USING (cohort_definition_id, person_id)
WHERE onset IS NULL OR onset > index_date
