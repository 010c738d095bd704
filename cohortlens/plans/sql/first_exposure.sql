SELECT person_id, drug_concept_id, drug_era_start_date AS index_date, drug_era_end_date AS exposure_end
FROM drug_era
WHERE drug_concept_id > 0
QUALIFY row_number() OVER (
    PARTITION BY person_id, drug_concept_id ORDER BY drug_era_start_date NULLS LAST, drug_era_end_date NULLS LAST
) = 1
