-- Each two drugs directly under one class, in both orders.
WITH classes AS (
    FROM concept_relationship WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
)
SELECT DISTINCT a.concept_id_1 AS drug_concept_id, b.concept_id_1 AS rival_id
FROM classes AS a
JOIN classes AS b USING (concept_id_2)
WHERE a.concept_id_1 <> b.concept_id_1
