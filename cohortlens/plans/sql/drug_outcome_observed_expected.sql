-- uses: time_at_risk, person_time_incidence
WITH per_user AS (
    SELECT
        drug_concept_id,
        person_id,
        itt_case,
        sum(
            rates.cases / rates.person_days * (
                least(index_date + itt_days, make_date(index_year, 12, 31))
                - greatest(index_date, make_date(index_year - 1, 12, 31))
            )
        ) AS risk
    FROM time_at_risk
    JOIN person USING (person_id)
    JOIN concept ON concept_id = gender_concept_id
    LEFT JOIN person_time_incidence AS rates
        ON cohort_definition_id = 1
        AND gender = concept_name
        AND index_year BETWEEN year(index_date) AND year(index_date + itt_days)
        AND age_decile = (index_year - year_of_birth) // 10
    WHERE year_of_birth IS NOT NULL AND concept_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    drug_concept_id,
    count(*) AS at_risk,
    count(*) FILTER (itt_case) AS observed,
    coalesce(sum(risk), 0) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM per_user
GROUP BY drug_concept_id
