-- The counts that approx_drug_cohort_overlap estimates.
WITH users AS (
    SELECT DISTINCT drug_concept_id, person_id FROM drug_era WHERE drug_concept_id > 0
),
subjects AS (
    SELECT DISTINCT cohort_definition_id, subject_id AS person_id FROM cohort
),
shared AS (
    SELECT drug_concept_id, cohort_definition_id, count(*) AS people_both
    FROM users
    JOIN subjects USING (person_id)
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(people_both, 0) AS people_both)
FROM (
    FROM (SELECT drug_concept_id, count(*) AS drug_people FROM users GROUP BY ALL),
        (SELECT cohort_definition_id, count(*) AS cohort_people FROM subjects GROUP BY ALL)
)
LEFT JOIN shared USING (drug_concept_id, cohort_definition_id)
