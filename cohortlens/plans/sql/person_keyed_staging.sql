SELECT
    id AS person_id,
    id IN (SELECT person_id FROM person) AS has_person_row,
    (SELECT count(*) FROM observation_period WHERE observation_period.person_id = id) AS period_rows,
    (SELECT count(*) FROM drug_era WHERE drug_era.person_id = id) AS era_rows,
    (SELECT count(*) FROM cohort WHERE subject_id = id) AS episode_rows
FROM (
    SELECT person_id AS id FROM person
    UNION SELECT person_id FROM observation_period
    UNION SELECT person_id FROM drug_era
    UNION SELECT subject_id FROM cohort
)
