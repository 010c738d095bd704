-- Each frequent set, with its members, grows by one higher drug id at a time.
-- uses: onsets
WITH RECURSIVE members AS (
    SELECT person_id, onset, count(*) OVER () AS all_members FROM onsets WHERE cohort_definition_id = 1
),
started AS (
    SELECT DISTINCT person_id, drug_concept_id
    FROM members
    JOIN drug_era USING (person_id)
    WHERE drug_concept_id > 0 AND onset - drug_era_start_date BETWEEN 1 AND 365
),
held AS (
    SELECT person_id, all_members, []::BIGINT[] AS drugs FROM members
    UNION ALL
    SELECT person_id, all_members, list_append(held.drugs, drug_concept_id)
    FROM held
    JOIN started USING (person_id)
    WHERE drug_concept_id > coalesce(held.drugs[-1], 0)
    QUALIFY count(*) OVER (PARTITION BY held.drugs, drug_concept_id) >= greatest(5, all_members / 200)
)
SELECT drugs, len(drugs)::INTEGER AS set_size, count(*) AS people, count(*) / all_members AS support
FROM held
WHERE len(drugs) > 0
GROUP BY drugs, all_members
