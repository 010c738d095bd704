-- uses: stratified_incidence
SELECT
    (dense_rank() OVER (ORDER BY age_decile))::INTEGER AS panel_index,
    age_decile,
    gender,
    index_year,
    1000 * coalesce(incidence, 0) AS incidence_per_1000,
    min(index_year) OVER () AS year_min,
    max(index_year) OVER () AS year_max,
    max(1000 * coalesce(incidence, 0)) OVER () AS incidence_max
FROM stratified_incidence
WHERE age_decile IS NOT NULL
