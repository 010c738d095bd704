-- How many matches of each fixed pattern a document has.
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(
                text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2)
            IF length(value) >= 6]) AS n_assign,
       len([run FOR run IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(run) >= 20]) AS n_access,
       len([run FOR run IN regexp_extract_all(text, '[0-9a-f]+') IF length(run) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
