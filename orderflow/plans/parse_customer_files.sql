-- with landing_docs
SELECT file_name,
       coalesce(json_extract_string(body, '$.id'), '') AS id,
       coalesce(json_extract_string(body, '$.created_time'), '') AS created_time,
       coalesce(json_extract_string(body, '$.full_name'), '') AS full_name,
       coalesce(json_extract_string(body, '$.salulation'), '') AS salulation,
       coalesce(json_extract_string(body, '$.first_name'), '') AS first_name,
       coalesce(json_extract_string(body, '$.last_name'), '') AS last_name,
       coalesce(json_extract_string(body, '$.full_address'), '') AS full_address,
       coalesce(CAST(json_extract(body, '$.street_number') AS BIGINT), 0) AS street_number,
       coalesce(json_extract_string(body, '$.street_name'), '') AS street_name,
       coalesce(json_extract_string(body, '$.city'), '') AS city,
       coalesce(json_extract_string(body, '$.postcode'), '') AS postcode,
       coalesce(json_extract_string(body, '$.state'), '') AS state
FROM outcomes WHERE entity = 'customer' AND outcome IN ('loaded', 'duplicate')
