-- uses: observed_person_years
SELECT index_year, gender, age_decile, count(*) AS total_count
FROM observed_person_years
GROUP BY ALL
