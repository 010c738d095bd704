-- uses: onsets, observation_spans, cohort_ids
WITH RECURSIVE counted AS (
    SELECT cohort_definition_id, person_id, onset AS event_date FROM onsets
    UNION ALL
    SELECT cohort_definition_id, person_id, min(cohort_start_date)
    FROM counted
    JOIN cohort USING (cohort_definition_id)
    WHERE subject_id = person_id AND cohort_start_date > event_date + 90
    GROUP BY cohort_definition_id, person_id
),
per_person AS (
    SELECT cohort_definition_id, person_id, count(*) FILTER (day = 0) AS seen, count(*) FILTER (day > 0) AS days_lost
    FROM (SELECT *, unnest(range(91))::INTEGER AS day FROM counted)
    JOIN observation_spans USING (person_id)
    WHERE event_date + day BETWEEN span_start AND span_end
    GROUP BY ALL
),
totals AS (
    SELECT
        cohort_definition_id,
        coalesce(sum(seen), 0)::BIGINT AS event_count,
        count(*) FILTER (seen >= 1) AS people,
        count(*) FILTER (seen >= 2) AS repeat_people,
        ((SELECT coalesce(sum(span_days), 0) FROM observation_spans) - coalesce(sum(days_lost), 0))::BIGINT
            AS person_days
    FROM cohort_ids
    LEFT JOIN per_person USING (cohort_definition_id)
    GROUP BY cohort_definition_id
)
SELECT *, 36525000 * event_count / nullif(person_days, 0) AS rate_per_100k
FROM totals
