WITH periods AS (
    SELECT
        observation_period_id AS id,
        person_id,
        observation_period_start_date AS starts,
        observation_period_end_date AS ends
    FROM observation_period
    WHERE observation_period_start_date <= observation_period_end_date
),
eras AS MATERIALIZED (
    SELECT
        row_number() OVER () AS id, person_id, drug_concept_id, drug_era_start_date AS starts, drug_era_end_date AS ends
    FROM drug_era
    WHERE drug_concept_id > 0 AND drug_era_start_date <= drug_era_end_date
),
failures AS (
    SELECT 'overlapping_period' AS check_name, person_id
    FROM periods AS a
    SEMI JOIN periods AS b ON a.person_id = b.person_id AND a.id <> b.id AND a.starts <= b.ends AND b.starts <= a.ends
    UNION ALL
    SELECT 'overlapping_era', person_id
    FROM eras AS a
    SEMI JOIN eras AS b
        ON a.person_id = b.person_id AND a.drug_concept_id = b.drug_concept_id
        AND a.id <> b.id AND a.starts <= b.ends AND b.starts <= a.ends
    UNION ALL
    SELECT 'open_ended_period', person_id
    FROM observation_period
    WHERE observation_period_end_date > DATE '2023-12-31'
    UNION ALL
    SELECT 'period_before_birth', person_id
    FROM observation_period
    JOIN person USING (person_id)
    WHERE year(observation_period_start_date) < year_of_birth
    UNION ALL
    SELECT 'unobserved_era', person_id
    FROM drug_era
    ANTI JOIN periods ON periods.person_id = drug_era.person_id AND drug_era_start_date BETWEEN starts AND ends
    WHERE drug_era_start_date IS NOT NULL
    UNION ALL
    SELECT 'unobserved_episode', subject_id
    FROM cohort
    ANTI JOIN periods ON person_id = subject_id AND cohort_start_date BETWEEN starts AND ends
    WHERE cohort_start_date IS NOT NULL
    UNION ALL
    SELECT 'person_without_period', person_id
    FROM person
    ANTI JOIN periods USING (person_id)
)
SELECT check_name, count(person_id) AS failing_rows, count(DISTINCT person_id) AS failing_people
FROM (
    VALUES ('overlapping_period'), ('overlapping_era'), ('open_ended_period'), ('period_before_birth'),
        ('unobserved_era'), ('unobserved_episode'), ('person_without_period')
) AS checks (check_name)
LEFT JOIN failures USING (check_name)
GROUP BY check_name
