-- A span opens on a start whose eve is unobserved, and closes on the next end whose morrow is.
WITH clipped AS (
    SELECT
        person_id,
        greatest(observation_period_start_date, DATE '2008-01-01') AS starts,
        least(observation_period_end_date, DATE '2023-12-31') AS ends
    FROM observation_period
    WHERE observation_period_start_date <= observation_period_end_date AND starts <= ends
),
openings AS (
    SELECT DISTINCT person_id, starts AS span_start
    FROM clipped AS a
    ANTI JOIN clipped AS b ON a.person_id = b.person_id AND a.starts - 1 BETWEEN b.starts AND b.ends
),
closings AS (
    SELECT DISTINCT person_id, ends AS closing
    FROM clipped AS a
    ANTI JOIN clipped AS b ON a.person_id = b.person_id AND a.ends + 1 BETWEEN b.starts AND b.ends
),
spans AS (
    SELECT person_id, span_start, min(closing) AS span_end
    FROM openings
    JOIN closings USING (person_id)
    WHERE closing >= span_start
    GROUP BY ALL
)
SELECT person_id, span_start, span_end, (span_end - span_start + 1)::INTEGER AS span_days, count(*) AS period_rows
FROM spans
JOIN clipped USING (person_id)
WHERE starts BETWEEN span_start AND span_end
GROUP BY ALL
