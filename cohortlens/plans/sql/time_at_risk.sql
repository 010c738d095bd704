-- uses: followed_users, onsets
SELECT
    drug_concept_id,
    person_id,
    index_date,
    observation_end,
    onset AS outcome_date,
    coalesce(onset <= observation_end, false) AS itt_case,
    (if(itt_case, onset, observation_end) - index_date)::INTEGER AS itt_days,
    coalesce(onset <= exposure_end, false) AS pp_case,
    greatest(if(pp_case, onset, exposure_end) - index_date, 0)::INTEGER AS pp_days
FROM followed_users
LEFT JOIN (FROM onsets WHERE cohort_definition_id = 1) USING (person_id)
WHERE onset IS NULL OR onset > index_date
