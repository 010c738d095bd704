-- uses: onsets, observation_spans, first_exposure
WITH pathways AS (
    SELECT
        cohort_definition_id,
        coalesce(list(drug_concept_id ORDER BY index_date, drug_concept_id) FILTER (index_date IS NOT NULL), [])
            AS pathway
    FROM onsets
    JOIN observation_spans AS spans
        ON spans.person_id = onsets.person_id AND span_start <= onset AND onset + 365 <= span_end
    LEFT JOIN first_exposure ON first_exposure.person_id = onsets.person_id AND index_date BETWEEN onset AND onset + 365
    GROUP BY cohort_definition_id, onsets.person_id
)
SELECT
    cohort_definition_id,
    pathway,
    count(*) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY cohort_definition_id) AS share
FROM pathways
GROUP BY cohort_definition_id, pathway
