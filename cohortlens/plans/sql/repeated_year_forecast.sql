-- The forecast that incidence_forecast should beat: each month as it was a year before.
-- uses: monthly_incidence
SELECT
    months.cohort_definition_id,
    months.month_start,
    months.incidence_per_1000 AS actual,
    coalesce(year_before.incidence_per_1000, 0) AS repeated
FROM monthly_incidence AS months
LEFT JOIN monthly_incidence AS year_before
    ON year_before.cohort_definition_id = months.cohort_definition_id
    AND year_before.month_start + INTERVAL 1 YEAR = months.month_start
WHERE year(months.month_start) = 2023
