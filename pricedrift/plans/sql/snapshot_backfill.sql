-- Cumulative snapshots for 2025-01-07 and every 7th day after it up to 2026-06-30.
WITH csv AS (
  SELECT object_key, landed_at,
         NULLIF(make, '') AS make,
         NULLIF(country, '') AS country,
         TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS price
  FROM listing_rows
  WHERE ends_with(lower(object_key), '.csv')
),
dates AS (SELECT CAST(d AS DATE) AS ingest_date
          FROM generate_series(TIMESTAMP '2025-01-07', TIMESTAMP '2026-06-30', INTERVAL 7 DAY) t(d))
SELECT make, country, CAST(avg(price) AS DOUBLE) AS avg_price, dates.ingest_date
FROM csv JOIN dates ON landed_at < CAST(dates.ingest_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY make, country, dates.ingest_date
