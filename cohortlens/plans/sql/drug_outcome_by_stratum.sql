-- uses: time_at_risk
SELECT
    drug_concept_id,
    concept_name AS gender,
    (year(index_date) - year_of_birth) // 10 AS age_decile,
    count(*) AS at_risk,
    count(*) FILTER (pp_case) AS pp_cases,
    sum(users.pp_days)::BIGINT AS pp_days,
    coalesce(365250 * pp_cases / nullif(sum(users.pp_days), 0), 0) AS pp_rate_per_1000,
    count(*) FILTER (itt_case) AS itt_cases,
    sum(users.itt_days)::BIGINT AS itt_days,
    coalesce(365250 * itt_cases / nullif(sum(users.itt_days), 0), 0) AS itt_rate_per_1000
FROM time_at_risk AS users
JOIN person USING (person_id)
JOIN concept ON concept_id = gender_concept_id
GROUP BY drug_concept_id, gender, age_decile
