-- Weighting a year by its cases is the same as repeating it once for each case.
-- uses: stratified_incidence_all_cohorts
WITH repeated AS (
    SELECT *, unnest(range(person_count)) FROM stratified_incidence_all_cohorts WHERE person_count IS NOT NULL
)
SELECT
    cohort_definition_id, gender, age_decile,
    count(DISTINCT index_year) AS year_count,
    count(*) AS cases,
    exp(regr_slope(ln(incidence), index_year)) AS annual_ratio,
    annual_ratio / exp(1.96 / sqrt(regr_sxx(ln(incidence), index_year))) AS ci_low,
    annual_ratio * exp(1.96 / sqrt(regr_sxx(ln(incidence), index_year))) AS ci_high
FROM repeated
GROUP BY cohort_definition_id, gender, age_decile
HAVING year_count >= 3
