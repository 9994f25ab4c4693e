-- Compacted records per UTC minute of their first commit.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT date_trunc('minute', committed_ts AT TIME ZONE 'UTC') AS minute, count(*) AS records
FROM c GROUP BY 1
