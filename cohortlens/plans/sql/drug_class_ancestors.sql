-- Breadth-first search: each step keeps the ids that it has reached for the first time.
WITH RECURSIVE walk AS (
    SELECT DISTINCT drug_concept_id, [drug_concept_id] AS reached, [drug_concept_id] AS seen, 0 AS levels
    FROM drug_era
    WHERE drug_concept_id > 0
    UNION ALL
    SELECT drug_concept_id, list(DISTINCT concept_id_2), seen || list(DISTINCT concept_id_2), levels + 1
    FROM (SELECT *, unnest(reached) AS concept_id_1 FROM walk)
    JOIN concept_relationship USING (concept_id_1)
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL AND NOT list_contains(seen, concept_id_2)
    GROUP BY drug_concept_id, seen, levels
)
SELECT drug_concept_id, unnest(reached) AS ancestor_concept_id, levels AS min_levels
FROM walk
