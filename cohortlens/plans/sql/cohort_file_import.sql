WITH split AS (
    SELECT
        line_id,
        [
            regexp_replace(trim(field, ' ' || chr(9) || chr(13)), '(?s)^"(.*)"$', '\1')
            FOR field IN string_split(line_text, ',')
        ] AS fields
    FROM cohort_upload
    WHERE line_no <> 1
),
typed AS (
    SELECT
        *,
        [if(regexp_full_match(field, '[0-9]{1,18}'), TRY_CAST(field AS BIGINT), NULL) FOR field IN fields] AS ids,
        [
            if(
                regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field >= '1900',
                TRY_CAST(field AS DATE),
                NULL
            )
            FOR field IN fields
        ] AS dates
    FROM split
),
judged AS (
    SELECT
        *,
        CASE
            WHEN fields IS NULL OR len(fields) <> 4 THEN 'malformed'
            WHEN ids[1] IS NULL OR ids[2] IS NULL THEN 'bad_id'
            WHEN dates[3] IS NULL OR (dates[4] IS NULL AND fields[4] NOT IN ('', 'NA')) THEN 'bad_date'
            WHEN dates[4] < dates[3] THEN 'reversed'
            ELSE 'ok'
        END AS status
    FROM typed
)
SELECT
    line_id,
    status,
    if(status = 'ok', ids[1], NULL) AS cohort_definition_id,
    if(status = 'ok', ids[2], NULL) AS subject_id,
    if(status = 'ok', dates[3], NULL) AS cohort_start_date,
    if(status = 'ok', dates[4], NULL) AS cohort_end_date
FROM judged
