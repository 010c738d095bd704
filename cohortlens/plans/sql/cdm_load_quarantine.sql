WITH intervals AS (
    SELECT
        'drug_era' AS table_name, person_id, drug_era_start_date AS starts, drug_era_end_date AS ends, drug_concept_id
    FROM drug_era
    UNION ALL
    SELECT 'observation_period', person_id, observation_period_start_date, observation_period_end_date, NULL
    FROM observation_period
    UNION ALL
    SELECT 'cohort', subject_id, cohort_start_date, cohort_end_date, NULL
    FROM cohort
),
verdicts AS (
    SELECT
        table_name,
        CASE
            WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
            WHEN starts IS NULL OR ends IS NULL THEN 'missing_value'
            WHEN ends < starts THEN 'reversed'
            WHEN table_name <> 'drug_era' THEN 'ok'
            WHEN drug_concept_id IS NULL OR drug_concept_id <= 0 THEN 'unmapped'
            WHEN drug_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
            ELSE 'ok'
        END AS verdict
    FROM intervals
    UNION ALL
    SELECT
        'person',
        CASE
            WHEN year_of_birth IS NULL OR gender_concept_id IS NULL THEN 'missing_value'
            WHEN gender_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
            ELSE 'ok'
        END
    FROM person
)
SELECT table_name, verdict, count(*) AS row_count
FROM verdicts
GROUP BY ALL
