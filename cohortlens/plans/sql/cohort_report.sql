-- uses: stratified_incidence, overall_incidence_rate, drug_outcome_summary
WITH outputs AS (
    SELECT
        'stratified' AS kind,
        'INDEX_YEAR,GENDER,AGE_DECILE,PERSON_COUNT,TOTAL_COUNT,INCIDENCE' AS header,
        count(*) AS row_count,
        coalesce(sum(incidence), 0) AS measure_sum
    FROM stratified_incidence
    UNION ALL
    SELECT
        'aggregated',
        'CDM_SOURCE_NAME,INCIDENCE_PER_100K_YEARS',
        count(*),
        coalesce(sum(incidence_per_100k_years), 0)
    FROM overall_incidence_rate
    UNION ALL
    SELECT
        'drug_outcome_summary',
        'COHORT_DEFINITION_ID,DRUG_COHORT_DEFINITION_NAME,CONDITION_CONCEPT_ID,PHENOTYPE_COHORT_DEFINITION_NAME,'
            || 'NUM_PERSONS_PP_RISK,NUM_PERSONS_POST_PP,PT_PP,IP_PP_1000PP,IR_PP_1000PP,'
            || 'NUM_PERSONS_POST_ITT,PT_ITT,IP_ITT_1000PP,IR_ITT_1000PP',
        count(*),
        coalesce(sum(ir_itt_1000pp), 0)
    FROM drug_outcome_summary
)
SELECT '1_' || cdm_source_name || '_' || kind || '.csv' AS file_name, header, row_count, measure_sum
FROM outputs, cdm_source
UNION ALL
SELECT kind || '.csv', header, row_count, measure_sum
FROM outputs
WHERE kind = 'drug_outcome_summary'
