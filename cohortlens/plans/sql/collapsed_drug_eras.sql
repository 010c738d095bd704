-- An era opens an exposure unless one that starts earlier ends at most 30 days before it.
WITH eras AS (
    SELECT DISTINCT
        drug_era_id, person_id, drug_concept_id,
        drug_era_start_date AS starts,
        greatest(drug_era_start_date, drug_era_end_date) AS ends
    FROM drug_era
    WHERE drug_concept_id > 0 AND drug_era_start_date IS NOT NULL
),
openings AS (
    SELECT person_id, drug_concept_id, starts AS opening
    FROM eras AS a
    ANTI JOIN eras AS b
        ON a.person_id = b.person_id AND a.drug_concept_id = b.drug_concept_id
        AND b.starts < a.starts AND a.starts <= b.ends + 30
),
assigned AS (
    SELECT eras.*, max(opening) AS era_start
    FROM eras
    JOIN openings USING (person_id, drug_concept_id)
    WHERE opening <= starts
    GROUP BY ALL
)
SELECT person_id, drug_concept_id, era_start, max(ends) AS era_end, count(*) AS source_eras
FROM assigned
GROUP BY ALL
