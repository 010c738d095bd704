-- Each observation span cut into its calendar years.
-- uses: observation_spans
SELECT
    person_id,
    range::INTEGER AS index_year,
    greatest(span_start, make_date(range, 1, 1)) AS first_day,
    least(span_end, make_date(range, 12, 31)) AS last_day
FROM observation_spans
JOIN range(2008, 2024) ON range BETWEEN year(span_start) AND year(span_end)
