WITH winners AS (
    FROM observation_period_change
    WHERE change_type IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY observation_period_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT observation_period_id, person_id, observation_period_start_date, observation_period_end_date
FROM observation_period
ANTI JOIN winners USING (observation_period_id)
UNION ALL
SELECT observation_period_id, person_id, observation_period_start_date, observation_period_end_date
FROM winners
WHERE change_type <> 'D'
