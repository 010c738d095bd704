-- The people whom propensity_matched_effects may match, with their covariates.
-- uses: followed_users, rival_drugs, first_exposure, onsets
SELECT
    least(drug_concept_id, rival_id) AS drug_a,
    greatest(drug_concept_id, rival_id) AS drug_b,
    drug_concept_id < rival_id AS in_a,
    person_id,
    (year(index_date) - year_of_birth)::INTEGER AS age,
    year(index_date)::INTEGER AS index_year,
    (
        SELECT count(*)::INTEGER
        FROM first_exposure AS other
        WHERE other.person_id = own.person_id AND other.index_date < own.index_date
    ) AS earlier_drugs,
    (
        SELECT count(*)::INTEGER FROM onsets WHERE onsets.person_id = own.person_id AND onset < own.index_date
    ) AS earlier_cohorts
FROM (FROM followed_users JOIN person USING (person_id) JOIN rival_drugs USING (drug_concept_id)) AS own
ANTI JOIN first_exposure AS rival
    ON rival.person_id = own.person_id AND rival.drug_concept_id = rival_id AND rival.index_date <= own.index_date
WHERE year_of_birth IS NOT NULL AND gender_concept_id IS NOT NULL
