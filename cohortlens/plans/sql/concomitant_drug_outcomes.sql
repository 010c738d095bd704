-- uses: collapsed_drug_eras, observation_spans, onsets
WITH shared AS (
    SELECT
        a.drug_concept_id AS drug_a,
        b.drug_concept_id AS drug_b,
        person_id,
        onset,
        greatest(a.era_start, b.era_start, span_start) AS first_day,
        least(a.era_end, b.era_end, span_end, onset) AS last_day
    FROM collapsed_drug_eras AS a
    JOIN collapsed_drug_eras AS b USING (person_id)
    JOIN observation_spans USING (person_id)
    LEFT JOIN (FROM onsets WHERE cohort_definition_id = 1) USING (person_id)
    WHERE a.drug_concept_id < b.drug_concept_id
)
SELECT
    drug_a,
    drug_b,
    count(DISTINCT person_id) AS people,
    sum(last_day - first_day + 1)::BIGINT AS person_days,
    count(*) FILTER (onset BETWEEN first_day AND last_day) AS cases,
    365250 * cases / person_days AS rate_per_1000
FROM shared
WHERE first_day <= last_day
GROUP BY drug_a, drug_b
