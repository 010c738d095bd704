-- uses: period_whole_years
SELECT
    cdm_source_name,
    100000 * (SELECT count(DISTINCT subject_id) FROM cohort WHERE cohort_definition_id = 1)
        / (SELECT nullif(sum(whole_years), 0) FROM period_whole_years) AS incidence_per_100k_years
FROM cdm_source
