-- Per docket: distinct captures, captures over a day late, max and lower-median delay in seconds.
WITH once AS (SELECT DISTINCT capture_id, docket_id, fetched_at, ingested_at FROM captures),
delays AS (
  SELECT docket_id, CAST(floor((epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS delay
  FROM once
)
SELECT docket_id,
       CAST(count(*) AS BIGINT) AS captures,
       CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late,
       max(delay) AS max_delay_s,
       CAST(quantile_disc(delay, 0.5) AS BIGINT) AS p50_delay_s
FROM delays
GROUP BY docket_id
