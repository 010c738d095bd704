-- uses: first_exposure, onsets
WITH histories AS (
    SELECT drug_concept_id, users.person_id, index_date, max(index_date - observation_period_start_date) AS days_before
    FROM first_exposure AS users
    LEFT JOIN observation_period AS period
        ON period.person_id = users.person_id
        AND index_date BETWEEN observation_period_start_date AND observation_period_end_date
    GROUP BY ALL
)
SELECT
    drug_concept_id,
    count(*) AS users,
    count(*) FILTER (index_date IS NULL) AS undated,
    count(index_date) FILTER (days_before IS NULL) AS unobserved,
    count(*) FILTER (days_before < 365) AS short_history,
    count(*) FILTER (days_before >= 365 AND onset <= index_date) AS prior_outcome,
    count(*) FILTER (days_before >= 365 AND (onset IS NULL OR onset > index_date)) AS at_risk
FROM histories
LEFT JOIN (FROM onsets WHERE cohort_definition_id = 1) USING (person_id)
GROUP BY drug_concept_id
