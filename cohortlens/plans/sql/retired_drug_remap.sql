-- A walk with more hops than there are retired ids has entered a loop.
WITH RECURSIVE successors AS (
    SELECT concept_id_1 AS code, min(concept_id_2) AS successor
    FROM concept_relationship
    WHERE relationship_id = 'Replaced by' AND invalid_reason IS NULL
    GROUP BY ALL
),
drugs AS (
    SELECT drug_concept_id, count(*) AS era_rows FROM drug_era WHERE drug_concept_id > 0 GROUP BY ALL
),
walk AS (
    SELECT drug_concept_id, drug_concept_id AS code, 0 AS hops FROM drugs
    UNION ALL
    SELECT drug_concept_id, successor, hops + 1
    FROM walk
    JOIN successors USING (code)
    WHERE hops <= (SELECT count(*) FROM successors)
)
SELECT drug_concept_id, code AS current_concept_id, hops, era_rows
FROM drugs
LEFT JOIN (FROM walk ANTI JOIN successors USING (code)) USING (drug_concept_id)
