-- uses: time_at_risk
WITH case_days AS (
    SELECT
        drug_concept_id,
        followup_day,
        count(*) AS at_risk,
        count(*) FILTER (itt_case AND itt_days = followup_day) AS cases
    FROM (SELECT DISTINCT drug_concept_id, itt_days AS followup_day FROM time_at_risk WHERE itt_case)
    JOIN time_at_risk USING (drug_concept_id)
    WHERE itt_days >= followup_day
    GROUP BY ALL
),
curves AS (
    SELECT
        *,
        product(1 - cases / at_risk) OVER so_far AS survival,
        sum(cases / nullif(at_risk * (at_risk - cases), 0)) OVER so_far AS relative_variance
    FROM case_days
    WINDOW so_far AS (PARTITION BY drug_concept_id ORDER BY followup_day)
)
SELECT * EXCLUDE (relative_variance), nullif(survival, 0) * sqrt(relative_variance) AS standard_error
FROM curves
