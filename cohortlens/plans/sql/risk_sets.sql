-- Each case with everybody from whom matched_controls may draw.
-- uses: observation_spans, onsets
WITH people AS (
    FROM observation_spans
    JOIN person USING (person_id)
    LEFT JOIN (FROM onsets WHERE cohort_definition_id = 1) USING (person_id)
)
SELECT cases.person_id AS case_id, cases.onset, list(controls.person_id) AS candidates
FROM people AS cases
JOIN people AS controls USING (gender_concept_id, year_of_birth)
WHERE cases.onset BETWEEN cases.span_start AND cases.span_end
    AND cases.onset BETWEEN controls.span_start AND controls.span_end
    AND (controls.onset IS NULL OR controls.onset > cases.onset)
GROUP BY ALL
