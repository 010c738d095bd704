-- uses: new_users, observation_spans
WITH kept AS (
    SELECT new_users.*, count(*) OVER (PARTITION BY drug_concept_id) AS users
    FROM new_users
    JOIN observation_spans USING (person_id)
    WHERE span_start <= index_date - 180 AND index_date + 180 <= span_end
)
SELECT
    drug_concept_id,
    cohort_definition_id AS outcome_cohort_id,
    users,
    count(DISTINCT person_id) FILTER (cohort_start_date < index_date) AS cases_before,
    count(DISTINCT person_id) FILTER (cohort_start_date > index_date) AS cases_after,
    (2 * cases_after + 1) / (2 * cases_before + 1) AS ratio
FROM kept
JOIN cohort ON subject_id = person_id AND abs(cohort_start_date - index_date) BETWEEN 1 AND 180
GROUP BY drug_concept_id, cohort_definition_id, users
