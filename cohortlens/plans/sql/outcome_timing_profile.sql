-- uses: new_users, observation_spans
WITH steps AS (
    SELECT
        range::INTEGER AS step,
        if(step > 0, 30 * step - 29, 30 * step) AS first_day,
        if(step < 0, 30 * step + 29, 30 * step) AS last_day
    FROM range(-12, 13)
)
SELECT
    drug_concept_id,
    step,
    count(DISTINCT person_id) AS observed,
    count(DISTINCT subject_id) AS cases,
    1000 * cases / observed AS cases_per_1000
FROM (FROM new_users, steps)
JOIN observation_spans USING (person_id)
LEFT JOIN cohort
    ON cohort_definition_id = 1 AND subject_id = person_id
    AND cohort_start_date BETWEEN index_date + first_day AND index_date + last_day
WHERE span_start <= index_date + first_day AND index_date + last_day <= span_end
GROUP BY drug_concept_id, step
