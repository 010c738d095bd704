WITH registry AS (
    SELECT
        cohort_definition_id,
        subject_id,
        min(cohort_start_date) AS first_start,
        max(cohort_start_date) AS last_start,
        first(loaded_at ORDER BY cohort_start_date, loaded_at) AS first_known_at
    FROM cohort
    WHERE cohort_start_date IS NOT NULL
    GROUP BY ALL
)
SELECT registry.*, bool_or(cohort_start_date > first_start AND loaded_at < first_known_at) AS backdated
FROM registry
JOIN cohort USING (cohort_definition_id, subject_id)
GROUP BY ALL
