-- uses: onsets, observation_spans
WITH sorted AS (
    SELECT
        cohort_definition_id,
        concept_name AS gender,
        count(*) AS people,
        avg(year(onset) - year_of_birth) AS age_mean,
        count(year_of_birth) AS aged_people,
        list_sort(list((year(onset) - year_of_birth)::INTEGER), 'ASC', 'NULLS LAST') AS ages,
        count(span_start) AS observed_people,
        list_sort(list((onset - span_start)::INTEGER), 'ASC', 'NULLS LAST') AS days_before,
        list_sort(list((span_end - onset)::INTEGER), 'ASC', 'NULLS LAST') AS days_after
    FROM onsets
    LEFT JOIN person ON person.person_id = onsets.person_id
    LEFT JOIN concept ON concept_id = gender_concept_id
    LEFT JOIN observation_spans AS spans ON spans.person_id = onsets.person_id AND onset BETWEEN span_start AND span_end
    GROUP BY cohort_definition_id, concept_name
)
SELECT
    cohort_definition_id, gender, people, age_mean,
    ages[ceil(0.25 * aged_people)::BIGINT] AS age_p25,
    ages[ceil(0.5 * aged_people)::BIGINT] AS age_median,
    ages[ceil(0.75 * aged_people)::BIGINT] AS age_p75,
    observed_people,
    days_before[ceil(0.5 * observed_people)::BIGINT] AS median_days_before,
    days_after[ceil(0.5 * observed_people)::BIGINT] AS median_days_after
FROM sorted
