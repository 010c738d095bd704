-- A drug's rank is one more than the number of drugs ahead of it, with rates compared by cross-multiplying.
-- uses: drug_outcome_all_cohorts
WITH candidates AS (
    SELECT
        condition_concept_id AS outcome_cohort_id,
        cohort_definition_id AS drug_concept_id,
        drug_cohort_definition_name AS drug_name,
        num_persons_post_pp AS cases,
        pt_pp,
        ir_pp_1000pp,
        (pt_pp * 365.25)::HUGEINT AS days
    FROM drug_outcome_all_cohorts
    WHERE num_persons_post_pp >= 3 AND pt_pp > 0
)
SELECT
    a.outcome_cohort_id,
    count(*)::INTEGER AS drug_rank,
    a.drug_concept_id,
    a.drug_name,
    a.cases AS num_persons_post_pp,
    a.pt_pp,
    a.ir_pp_1000pp
FROM candidates AS a
JOIN candidates AS b USING (outcome_cohort_id)
WHERE (b.cases * a.days, b.cases, -b.drug_concept_id) >= (a.cases * b.days, a.cases, -a.drug_concept_id)
GROUP BY ALL
HAVING count(*) <= 10
