-- uses: observed_person_years, cohort_ids
WITH subtotals AS (
    SELECT
        memberships.cohort_definition_id, index_year, gender, age_decile,
        count(DISTINCT subject_id) AS person_count,
        count(DISTINCT person_id) AS total_count
    FROM (FROM observed_person_years, cohort_ids WHERE gender IS NOT NULL AND age_decile IS NOT NULL) AS memberships
    LEFT JOIN cohort
        ON cohort.cohort_definition_id = memberships.cohort_definition_id
        AND subject_id = person_id AND year(cohort_start_date) = index_year
    GROUP BY memberships.cohort_definition_id, CUBE (index_year, gender, age_decile)
),
scored AS (
    SELECT
        *,
        person_count / total_count AS incidence,
        1.96::DOUBLE ** 2 / total_count AS pull,
        1.96 * sqrt((incidence * (1 - incidence) + pull / 4) / total_count) AS margin
    FROM subtotals
)
SELECT
    * EXCLUDE (pull, margin),
    if(person_count = 0, 0, (incidence + pull / 2 - margin) / (1 + pull)) AS ci_low,
    (incidence + pull / 2 + margin) / (1 + pull) AS ci_high
FROM scored
