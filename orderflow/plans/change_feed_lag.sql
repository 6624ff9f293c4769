-- with change_rows
SELECT * FROM (
SELECT make_timestamp(floor(ts_ms / 3600000)::BIGINT * 3600000000) AS hour, count(*) AS records, avg(lag) AS mean_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 3600) AS late_records
FROM (SELECT CAST(json_extract(e, '$.ts_ms') AS BIGINT) AS ts_ms,
             (epoch_us(broker_time) - CAST(json_extract(e, '$.ts_ms') AS BIGINT) * 1000) / 1e6 AS lag FROM env)
GROUP BY 1
)
