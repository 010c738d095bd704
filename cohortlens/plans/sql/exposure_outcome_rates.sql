-- The outcome summary for first exposures of three kinds: to a drug, to a drug class and to a cohort.
-- uses: first_exposure, drug_class_ancestors, first_outcome, cohort_ids
WITH candidates AS (
    SELECT 'drug' AS kind, drug_concept_id AS exposure_id, person_id, index_date, exposure_end
    FROM first_exposure
    UNION ALL
    SELECT 'class', ancestor_concept_id, person_id, drug_era_start_date, drug_era_end_date
    FROM drug_era
    JOIN drug_class_ancestors USING (drug_concept_id)
    WHERE min_levels > 0
    UNION ALL
    SELECT 'cohort', cohort_definition_id, subject_id, cohort_start_date, cohort_end_date
    FROM cohort
),
exposures AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY kind, exposure_id, person_id ORDER BY index_date NULLS LAST, exposure_end NULLS LAST
    ) = 1
),
per_period_pair AS (
    SELECT exposures.*, followed.observation_period_end_date AS observation_end
    FROM exposures
    JOIN observation_period AS washed USING (person_id)
    JOIN observation_period AS followed USING (person_id)
    WHERE index_date BETWEEN washed.observation_period_start_date + 365 AND washed.observation_period_end_date
        AND index_date BETWEEN followed.observation_period_start_date AND followed.observation_period_end_date
),
with_outcome AS (
    SELECT
        pairs.*,
        first_outcome.person_id IS NOT NULL AS is_subject,
        condition_start_date AS onset,
        coalesce(condition_start_date > index_date, true) AS at_risk
    FROM (FROM per_period_pair, cohort_ids WHERE kind <> 'class' OR cohort_definition_id = 1) AS pairs
    LEFT JOIN first_outcome
        ON first_outcome.person_id = pairs.person_id AND condition_concept_id = cohort_definition_id
),
totals AS (
    SELECT
        kind,
        exposure_id,
        cohort_definition_id AS outcome_cohort_id,
        count(*) FILTER (at_risk) AS people,
        count(*) FILTER (at_risk AND onset <= exposure_end) AS pp_cases,
        coalesce(sum(if(onset <= exposure_end, onset, exposure_end) - index_date) FILTER (at_risk), 0)
            / 365.25::DOUBLE AS pt_pp,
        count(*) FILTER (at_risk AND onset <= observation_end) AS itt_cases,
        coalesce(sum(if(onset <= observation_end, onset, observation_end) - index_date) FILTER (at_risk), 0)
            / 365.25::DOUBLE AS pt_itt
    FROM with_outcome
    GROUP BY kind, exposure_id, cohort_definition_id
    HAVING bool_or(is_subject)
)
SELECT
    kind,
    exposure_id,
    outcome_cohort_id,
    people AS num_persons_pp_risk,
    pp_cases AS num_persons_post_pp,
    pt_pp,
    1000 * pp_cases / greatest(people, 1) AS ip_pp_1000pp,
    1000 * pp_cases / if(pt_pp > 0, pt_pp, 0.001) AS ir_pp_1000pp,
    itt_cases AS num_persons_post_itt,
    pt_itt,
    1000 * itt_cases / greatest(people, 1) AS ip_itt_1000pp,
    1000 * itt_cases / if(pt_itt > 0, pt_itt, 0.001) AS ir_itt_1000pp
FROM totals
