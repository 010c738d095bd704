-- uses: time_at_risk, rival_drugs
WITH users AS (
    SELECT time_at_risk.*, gender_concept_id, (year(index_date) - year_of_birth) // 10 AS age_decile
    FROM time_at_risk
    JOIN person USING (person_id)
    WHERE year_of_birth IS NOT NULL AND gender_concept_id IS NOT NULL
),
arms AS (
    SELECT *, drug_concept_id < rival_id AS in_a
    FROM (FROM users JOIN rival_drugs USING (drug_concept_id)) AS own
    ANTI JOIN users AS other
        ON other.person_id = own.person_id AND other.drug_concept_id = rival_id AND other.index_date <= own.index_date
),
strata AS (
    SELECT
        least(drug_concept_id, rival_id) AS drug_a,
        greatest(drug_concept_id, rival_id) AS drug_b,
        count(*) FILTER (in_a) AS users_a,
        count(*) FILTER (NOT in_a) AS users_b,
        count(*) FILTER (in_a AND itt_case) AS cases_a,
        count(*) FILTER (NOT in_a AND itt_case) AS cases_b,
        sum(if(in_a, itt_days, 0)) AS days_a,
        sum(if(in_a, 0, itt_days)) AS days_b
    FROM arms
    GROUP BY drug_a, drug_b, gender_concept_id, age_decile
)
SELECT
    drug_a,
    drug_b,
    sum(COLUMNS('^(users|cases|days)_.$'))::BIGINT,
    sum(cases_a * days_b / nullif(days_a + days_b, 0))
        / nullif(sum(cases_b * days_a / nullif(days_a + days_b, 0)), 0) AS rate_ratio
FROM strata
GROUP BY drug_a, drug_b
HAVING sum(strata.users_a) > 0 AND sum(strata.users_b) > 0
