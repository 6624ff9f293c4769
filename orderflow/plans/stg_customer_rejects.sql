SELECT id, state, full_name,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'state_too_long' END AS reason
FROM raw_customer
WHERE id IS NULL OR (state IS NOT NULL AND length(state) > 2)
