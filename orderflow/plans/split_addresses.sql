WITH a AS (SELECT signup_id, coalesce(replace(full_address, chr(10), ' '), '') AS a FROM signups),
b AS (SELECT signup_id, a, split_part(a, ' ', 1) AS tok, string_split(split_part(a, ',', 1), ' ') AS h,
             contains(a, ',') AS has_comma, split_part(a, ',', 2) AS r FROM a)
SELECT signup_id, a AS full_address,
       CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL THEN CAST(tok AS BIGINT) ELSE 9999999999 END AS street_number,
       CASE WHEN len(h) >= 3 THEN array_to_string(h[2:len(h) - 1], ' ') ELSE '' END AS street_name,
       h[len(h)] AS city,
       CASE WHEN has_comma THEN regexp_extract(r, '(\S+)\s*$', 1) ELSE '' END AS postcode,
       CASE WHEN has_comma THEN regexp_extract(r, '(\S+)', 1) ELSE '' END AS state
FROM b
