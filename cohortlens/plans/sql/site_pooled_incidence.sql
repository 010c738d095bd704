-- uses: observation_spans, observed_starts
WITH site_years AS (
    SELECT care_site_id, sum(span_days) / 365.25::DOUBLE AS person_years
    FROM observation_spans
    JOIN person USING (person_id)
    GROUP BY ALL
),
estimates AS (
    SELECT cohort_definition_id, count(DISTINCT person_id) AS n, ln(100000 * n / person_years) AS estimate
    FROM observed_starts
    JOIN person USING (person_id)
    JOIN site_years USING (care_site_id)
    GROUP BY cohort_definition_id, care_site_id, person_years
),
between_sites AS (
    SELECT
        cohort_definition_id,
        sum(n * estimate ** 2) - sum(n * estimate) ** 2 / sum(n) AS q,
        if(count(*) = 1, 0, greatest(0, (q - count(*) + 1) / (sum(n) - sum(n * n) / sum(n)))) AS tau2
    FROM estimates
    GROUP BY cohort_definition_id
)
SELECT
    cohort_definition_id,
    count(*) AS sites,
    sum(n)::BIGINT AS cases,
    tau2,
    exp(sum(estimate / (1 / n + tau2)) / sum(1 / (1 / n + tau2))) AS pooled_per_100k,
    pooled_per_100k / exp(1.96 / sqrt(sum(1 / (1 / n + tau2)))) AS ci_low,
    pooled_per_100k * exp(1.96 / sqrt(sum(1 / (1 / n + tau2)))) AS ci_high
FROM estimates
JOIN between_sites USING (cohort_definition_id)
GROUP BY cohort_definition_id, tau2
