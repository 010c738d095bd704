WITH lags AS (
    SELECT
        cohort_definition_id,
        cohort_start_date,
        (make_timestamp(epoch_us(min(loaded_at)))::DATE - cohort_start_date)::INTEGER AS lag_days
    FROM cohort
    WHERE cohort_start_date IS NOT NULL
    GROUP BY cohort_definition_id, subject_id, cohort_start_date
)
SELECT
    cohort_definition_id,
    date_trunc('month', cohort_start_date)::DATE AS month_start,
    count(*) AS episodes,
    count(*) FILTER (lag_days <= 30) AS on_time,
    count(*) FILTER (lag_days BETWEEN 31 AND 365) AS late,
    count(*) FILTER (lag_days > 365) AS very_late,
    max(lag_days) AS max_lag_days
FROM lags
GROUP BY ALL
