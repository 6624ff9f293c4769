-- with landing_docs
SELECT * FROM (
    SELECT file_name, entity, record_id, created, landed_at,
           (epoch_us(landed_at) - epoch_us(created)) / 3.6e9 AS delay_hours
    FROM (
        SELECT file_name, entity, record_id, landed_at,
               timezone('UTC', TRY_CAST(json_extract_string(body, CASE WHEN entity = 'order' THEN '$.created_at' ELSE '$.created_time' END) AS TIMESTAMP)) AS created
        FROM outcomes WHERE outcome IN ('loaded', 'duplicate')
    ) WHERE created IS NOT NULL
) WHERE delay_hours > 24
