-- Each new user of each drug once, with the end of their follow-up.
-- uses: first_exposure
SELECT first_exposure.*, least(max(observation_period_end_date), DATE '2023-12-31') AS observation_end
FROM first_exposure
JOIN observation_period USING (person_id)
WHERE index_date <= DATE '2023-12-31'
    AND index_date BETWEEN observation_period_start_date + 365 AND observation_period_end_date
GROUP BY ALL
