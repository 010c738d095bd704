-- uses: onsets
SELECT
    cohort_definition_id,
    drug_concept_id,
    time_window,
    count(DISTINCT person_id) AS users,
    members,
    users / members AS share
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_definition_id) AS members FROM onsets)
JOIN drug_era USING (person_id)
JOIN (VALUES ('prior_year', -365, -1), ('entry_day', 0, 0), ('next_year', 1, 365))
    AS windows (time_window, first_day, last_day)
    ON drug_era_start_date - onset <= last_day AND greatest(drug_era_start_date, drug_era_end_date) - onset >= first_day
WHERE drug_concept_id > 0
GROUP BY cohort_definition_id, drug_concept_id, time_window, members
