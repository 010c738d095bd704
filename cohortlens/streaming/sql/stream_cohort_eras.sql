-- An episode opens a spell unless one that starts earlier ends at most 30 days before it.
WITH dated AS (
    SELECT
        cohort_definition_id,
        subject_id,
        cohort_start_date AS starts,
        greatest(cohort_start_date, cohort_end_date) AS ends
    FROM cohort
    WHERE cohort_start_date IS NOT NULL
),
openings AS (
    SELECT cohort_definition_id, subject_id, starts AS opening
    FROM dated AS a
    ANTI JOIN dated AS b
        ON a.cohort_definition_id = b.cohort_definition_id AND a.subject_id = b.subject_id
        AND b.starts < a.starts AND a.starts <= b.ends + 30
),
assigned AS (
    SELECT dated.*, max(opening) AS cohort_start_date
    FROM dated
    JOIN openings USING (cohort_definition_id, subject_id)
    WHERE opening <= starts
    GROUP BY ALL
)
SELECT
    cohort_definition_id, subject_id, cohort_start_date,
    max(ends) AS cohort_end_date,
    count(DISTINCT starts) AS episodes
FROM assigned
GROUP BY ALL
