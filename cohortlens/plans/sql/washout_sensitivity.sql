-- uses: first_exposure, onsets
WITH users AS (
    SELECT
        washout_days, drug_concept_id, person_id, index_date,
        least(max(observation_period_end_date), DATE '2023-12-31') AS observation_end
    FROM (SELECT *, unnest([0, 90, 180, 365, 730]) AS washout_days FROM first_exposure)
    JOIN observation_period USING (person_id)
    WHERE index_date <= DATE '2023-12-31'
        AND index_date BETWEEN observation_period_start_date + washout_days AND observation_period_end_date
    GROUP BY ALL
)
SELECT
    washout_days,
    drug_concept_id,
    count(*) AS at_risk,
    count(*) FILTER (onset <= observation_end) AS cases,
    sum(least(onset, observation_end) - index_date)::BIGINT AS person_days,
    if(person_days = 0, 0, 365250 * cases / person_days) AS rate_per_1000
FROM users
LEFT JOIN (FROM onsets WHERE cohort_definition_id = 1) USING (person_id)
WHERE onset IS NULL OR onset > index_date
GROUP BY washout_days, drug_concept_id
