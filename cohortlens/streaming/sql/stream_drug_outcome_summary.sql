-- uses: drug_outcome_summary
SELECT * FROM drug_outcome_summary
