-- uses: new_user_cohort, onsets
WITH exposures AS (
    SELECT
        users.cohort_definition_id AS drug_concept_id,
        cohort_end_date - cohort_start_date AS pp_days,
        observation_period_end_date - cohort_start_date AS itt_days,
        onset - cohort_start_date AS onset_day
    FROM new_user_cohort AS users
    JOIN observation_period AS period
        ON period.person_id = subject_id
        AND cohort_start_date BETWEEN observation_period_start_date AND observation_period_end_date
    LEFT JOIN onsets ON onsets.person_id = subject_id AND onsets.cohort_definition_id = 1
)
SELECT
    drug_concept_id,
    count(*) AS exposures,
    count(*) FILTER (onset_day <= 0) AS prior_exposures,
    coalesce(sum(pp_days), 0)::BIGINT AS pp_days_total,
    coalesce(sum(pp_days) FILTER (onset_day <= 0), 0)::BIGINT AS pp_days_prior,
    coalesce(sum(pp_days - onset_day) FILTER (onset_day BETWEEN 1 AND pp_days), 0)::BIGINT AS pp_days_after,
    sum(itt_days)::BIGINT AS itt_days_total,
    coalesce(sum(itt_days) FILTER (onset_day <= 0), 0)::BIGINT AS itt_days_prior,
    coalesce(sum(itt_days - onset_day) FILTER (onset_day BETWEEN 1 AND itt_days), 0)::BIGINT AS itt_days_after
FROM exposures
GROUP BY drug_concept_id
