-- Per UTC hour of ingest: records, those later than 2 s, their share and the worst latency.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
l AS (SELECT date_trunc('hour', ingest_ts AT TIME ZONE 'UTC') AS hour,
             epoch_us(committed_ts) - epoch_us(ingest_ts) AS us FROM c)
SELECT hour, count(*) AS records, count(*) FILTER (WHERE us > 2000000) AS breaches,
       (count(*) FILTER (WHERE us > 2000000))::DOUBLE / count(*) AS breach_ratio,
       max(trunc(us / 1000)::BIGINT) AS max_latency_ms
FROM l GROUP BY hour
