WITH r AS (SELECT DISTINCT topic, log_partition, log_offset FROM order_changes)
SELECT topic, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS records, max(log_offset) - min(log_offset) + 1 - count(*) AS missing
FROM r GROUP BY topic, log_partition
