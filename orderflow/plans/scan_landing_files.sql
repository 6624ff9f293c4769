SELECT CASE WHEN regexp_full_match(file_name, 'order.*\.json', 's') THEN 'order' ELSE 'customer' END AS entity,
       file_name, landed_at, CAST(octet_length(encode(body)) AS BIGINT) AS n_bytes
FROM landing_files
WHERE regexp_full_match(file_name, 'order.*\.json', 's') OR regexp_full_match(file_name, 'customer.*\.json', 's')
