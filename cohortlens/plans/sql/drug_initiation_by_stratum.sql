-- uses: new_users, observed_person_years, population_by_stratum
SELECT
    drug_concept_id, index_year, gender, age_decile,
    count(*) AS person_count,
    total_count,
    person_count / total_count AS incidence
FROM (SELECT *, year(index_date)::INTEGER AS index_year FROM new_users)
JOIN observed_person_years USING (person_id, index_year)
JOIN population_by_stratum USING (index_year, gender, age_decile)
GROUP BY drug_concept_id, index_year, gender, age_decile, total_count
