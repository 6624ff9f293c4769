WITH c AS (
    SELECT id, salulation, first_name, last_name, street_number, street_name, city, postcode, state,
           string_split(full_name, ' ') AS t, full_name,
           coalesce(replace(full_address, chr(10), ' '), '') AS a
    FROM raw_customer WHERE id IS NOT NULL
),
e AS (
    SELECT *,
        CASE WHEN full_name IS NULL THEN '' WHEN contains(t[1], '.') THEN t[1] ELSE '' END AS x_salulation,
        CASE WHEN full_name IS NULL THEN '' WHEN contains(t[1], '.') THEN t[2] ELSE t[1] END AS x_first_name,
        CASE WHEN full_name IS NULL THEN '' WHEN contains(t[1], '.') THEN t[3] ELSE t[2] END AS x_last_name,
        split_part(a, ' ', 1) AS tok, string_split(split_part(a, ',', 1), ' ') AS h, contains(a, ',') AS has_comma,
        split_part(a, ',', 2) AS r
    FROM c
),
x AS (
    SELECT id, salulation, first_name, last_name, street_number, street_name, city, postcode, state,
           x_salulation, x_first_name, x_last_name,
           CAST(CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL THEN CAST(tok AS BIGINT) ELSE 9999999999 END AS VARCHAR) AS x_street_number,
           CASE WHEN len(h) >= 3 THEN array_to_string(h[2:len(h) - 1], ' ') ELSE '' END AS x_street_name,
           h[len(h)] AS x_city,
           CASE WHEN has_comma THEN regexp_extract(r, '(\S+)\s*$', 1) ELSE '' END AS x_postcode,
           CASE WHEN has_comma THEN regexp_extract(r, '(\S+)', 1) ELSE '' END AS x_state
    FROM e
),
pairs AS (
    SELECT id, 'salulation' AS field, salulation AS stored, x_salulation AS expected FROM x
    UNION ALL SELECT id, 'first_name', first_name, x_first_name FROM x
    UNION ALL SELECT id, 'last_name', last_name, x_last_name FROM x
    UNION ALL SELECT id, 'street_number', street_number, x_street_number FROM x
    UNION ALL SELECT id, 'street_name', street_name, x_street_name FROM x
    UNION ALL SELECT id, 'city', city, x_city FROM x
    UNION ALL SELECT id, 'postcode', postcode, x_postcode FROM x
    UNION ALL SELECT id, 'state', state, x_state FROM x
)
SELECT DISTINCT id, field, stored, expected FROM pairs WHERE stored IS DISTINCT FROM expected
