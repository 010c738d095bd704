-- The people whom propensity_scores weights, with their arms.
-- uses: new_users
WITH most_started AS (
    SELECT drug_concept_id, row_number() OVER (ORDER BY count(*) DESC, drug_concept_id) AS place
    FROM new_users
    GROUP BY drug_concept_id
    QUALIFY place <= 2 AND count(*) OVER () >= 2
),
chosen AS (
    FROM new_users JOIN most_started USING (drug_concept_id)
)
SELECT person_id, index_date, place = 1 AS treated
FROM chosen AS own
ANTI JOIN chosen AS other
    ON other.person_id = own.person_id AND other.place <> own.place AND other.index_date <= own.index_date
WHERE person_id IN (SELECT person_id FROM person WHERE year_of_birth IS NOT NULL)
