-- uses: onsets
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_definition_id) AS people FROM onsets
)
SELECT
    a.cohort_definition_id AS cohort_a,
    b.cohort_definition_id AS cohort_b,
    a.people AS people_a,
    b.people AS people_b,
    count(*) AS people_both,
    count(*) FILTER (a.onset < b.onset) AS a_first,
    count(*) FILTER (a.onset > b.onset) AS b_first,
    count(*) FILTER (a.onset = b.onset) AS same_day,
    count(*) / (a.people + b.people - count(*)) AS jaccard
FROM members AS a
JOIN members AS b USING (person_id)
WHERE a.cohort_definition_id < b.cohort_definition_id
GROUP BY cohort_a, cohort_b, people_a, people_b
