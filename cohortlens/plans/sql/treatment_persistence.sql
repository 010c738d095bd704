-- uses: new_user_cohort, observation_spans, collapsed_drug_eras, rival_drugs, first_exposure
WITH users AS (
    SELECT DISTINCT cohort_definition_id AS drug_concept_id, person_id, cohort_start_date AS day_0
    FROM new_user_cohort
    JOIN observation_spans ON person_id = subject_id
    WHERE span_start <= cohort_start_date AND span_end >= cohort_start_date + 365
), switchers AS (
    SELECT DISTINCT users.drug_concept_id, users.person_id, true AS switches
    FROM users
    JOIN rival_drugs USING (drug_concept_id)
    JOIN first_exposure AS rival ON rival.person_id = users.person_id AND rival.drug_concept_id = rival_id
    WHERE rival.index_date - day_0 BETWEEN 1 AND 365
), fates AS (
    SELECT
        drug_concept_id,
        CASE WHEN arg_min(era_end - day_0, era_start) >= 365 THEN 'persistent'
             WHEN any_value(switches) THEN 'switched'
             WHEN bool_or(era_start - day_0 BETWEEN 1 AND 365) THEN 'restarted'
             ELSE 'stopped' END AS fate,
        sum(greatest(least(era_end - day_0, 365) - greatest(era_start - day_0, 1) + 1, 0)) / 365 AS share
    FROM users
    JOIN collapsed_drug_eras USING (drug_concept_id, person_id)
    LEFT JOIN switchers USING (drug_concept_id, person_id)
    GROUP BY drug_concept_id, person_id
)
SELECT
    drug_concept_id,
    count(*) AS users,
    count(*) FILTER (fate = 'persistent') AS persistent,
    count(*) FILTER (fate = 'switched') AS switched,
    count(*) FILTER (fate = 'restarted') AS restarted,
    count(*) FILTER (fate = 'stopped') AS stopped,
    avg(share) AS covered_share
FROM fates
GROUP BY drug_concept_id
