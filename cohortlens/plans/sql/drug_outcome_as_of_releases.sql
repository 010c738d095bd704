WITH releases AS (
    SELECT range::INTEGER AS release_year, make_date(range, 12, 31) AS study_end FROM range(2009, 2024)
),
firsts AS (
    SELECT release_year, study_end, person_id, drug_concept_id, min(drug_era_start_date) AS index_date
    FROM drug_era
    JOIN releases ON epoch(loaded_at) < epoch(study_end + 1)
    WHERE drug_concept_id > 0
    GROUP BY ALL
),
outcomes AS (
    SELECT release_year, subject_id AS person_id, min(cohort_start_date) AS onset
    FROM cohort
    JOIN releases ON epoch(loaded_at) < epoch(study_end + 1)
    WHERE cohort_definition_id = 1
    GROUP BY ALL
),
users AS (
    SELECT firsts.*, max(least(observation_period_end_date, study_end)) AS observation_end
    FROM firsts
    JOIN observation_period USING (person_id)
    WHERE index_date <= study_end
        AND index_date BETWEEN observation_period_start_date + 365 AND observation_period_end_date
    GROUP BY ALL
)
SELECT
    release_year,
    drug_concept_id,
    count(*) AS at_risk,
    count(*) FILTER (onset <= observation_end) AS cases,
    sum(least(onset, observation_end) - index_date)::BIGINT AS person_days,
    if(person_days = 0, 0, 365250 * cases / person_days) AS rate_per_1000
FROM users
LEFT JOIN outcomes USING (release_year, person_id)
WHERE onset IS NULL OR onset > index_date
GROUP BY release_year, drug_concept_id
