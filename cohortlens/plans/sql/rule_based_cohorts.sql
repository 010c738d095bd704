-- uses: observation_spans
WITH starts AS (
    SELECT DISTINCT cohort_definition_id, subject_id, cohort_start_date AS day_0 FROM cohort
), candidates AS (
    SELECT
        own.*,
        span_end,
        EXISTS (FROM starts AS other
                WHERE other.cohort_definition_id = own.cohort_definition_id AND other.subject_id = own.subject_id
                  AND other.day_0 - own.day_0 BETWEEN 30 AND 365) AS confirmed,
        EXISTS (FROM starts AS other
                WHERE other.cohort_definition_id = own.cohort_definition_id AND other.subject_id = own.subject_id
                  AND other.day_0 - own.day_0 BETWEEN -365 AND -1) AS recent,
        EXISTS (FROM drug_era
                WHERE drug_era.person_id = own.subject_id AND drug_concept_id > 0
                  AND drug_era_start_date - own.day_0 BETWEEN 0 AND 30) AS treated
    FROM starts AS own
    JOIN observation_spans ON person_id = subject_id AND day_0 BETWEEN span_start AND span_end
), qualifying AS (
    SELECT 'confirmed' AS definition_name, * FROM candidates WHERE confirmed
    UNION ALL SELECT 'treated', * FROM candidates WHERE treated
    UNION ALL SELECT 'strict', * FROM candidates WHERE confirmed AND treated AND NOT recent
)
SELECT definition_name, cohort_definition_id, subject_id,
       min(day_0) AS cohort_start_date, arg_min(span_end, day_0) AS cohort_end_date
FROM qualifying
GROUP BY ALL
