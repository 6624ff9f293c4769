-- with landing_docs
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_on, entity, outcome, count(*) AS files,
       CAST(sum(coalesce(octet_length(encode(text)), 0)) AS BIGINT) AS bytes
FROM outcomes GROUP BY 1, 2, 3
