-- The distinct days on which people start an episode inside one of their spans.
-- uses: observation_spans
SELECT DISTINCT cohort_definition_id, person_id, cohort_start_date
FROM cohort
JOIN observation_spans ON person_id = subject_id AND cohort_start_date BETWEEN span_start AND span_end
