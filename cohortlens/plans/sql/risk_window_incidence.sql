-- uses: time_at_risk_by_outcome
SELECT
    drug_concept_id,
    outcome_cohort_id,
    first_day,
    count(*) AS at_risk,
    count(*) FILTER (itt_case AND (last_day IS NULL OR itt_days <= last_day)) AS cases,
    sum(least(itt_days, last_day) - first_day + 1)::BIGINT AS person_days,
    365250 * cases / person_days AS rate_per_1000
FROM time_at_risk_by_outcome
SEMI JOIN (FROM time_at_risk_by_outcome WHERE itt_case) USING (drug_concept_id, outcome_cohort_id)
JOIN (VALUES (1, 30), (31, 90), (91, 180), (181, 365), (366, NULL)) AS windows (first_day, last_day)
    ON itt_days >= first_day
GROUP BY drug_concept_id, outcome_cohort_id, first_day
