SELECT DISTINCT cohort_definition_id FROM cohort
