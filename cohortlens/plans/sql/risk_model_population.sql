-- The people whom outcome_risk_model scores, with their labels.
-- uses: observation_spans, onsets
SELECT person_id, index_date, coalesce(onset - index_date <= 365, false) AS label, person_id % 5 = 0 AS held_out
FROM (SELECT person_id, min(span_start) + 365 AS index_date FROM observation_spans WHERE span_days > 730 GROUP BY ALL)
JOIN person USING (person_id)
LEFT JOIN (FROM onsets WHERE cohort_definition_id = 1) USING (person_id)
WHERE year_of_birth IS NOT NULL AND (onset IS NULL OR onset > index_date)
