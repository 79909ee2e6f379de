-- Alerts of weekly refreshes from 2025-01-07 to 2026-06-30, each against the previous non-empty run.
WITH csv AS (
  SELECT object_key, landed_at,
         NULLIF(make, '') AS make,
         NULLIF(country, '') AS country,
         TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS price
  FROM listing_rows
  WHERE ends_with(lower(object_key), '.csv')
),
dates AS (SELECT CAST(d AS DATE) AS ingest_date
          FROM generate_series(TIMESTAMP '2025-01-07', TIMESTAMP '2026-06-30', INTERVAL 7 DAY) t(d)),
snaps AS (
  SELECT make, country, CAST(avg(price) AS DOUBLE) AS avg_price, dates.ingest_date
  FROM csv JOIN dates ON landed_at < CAST(dates.ingest_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY make, country, dates.ingest_date
),
sd AS (SELECT DISTINCT ingest_date FROM snaps),
links AS (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS prev_day FROM sd),
pairs AS (
  SELECT c.ingest_date AS run_date, c.make, c.country, c.avg_price, p.avg_price AS prev_avg_price
  FROM snaps c JOIN links l ON c.ingest_date = l.ingest_date
  JOIN snaps p ON p.ingest_date = l.prev_day AND p.make = c.make AND p.country = c.country
),
chg AS (SELECT run_date, make, country, avg_price, prev_avg_price,
          CASE WHEN avg_price IS NULL OR prev_avg_price IS NULL OR prev_avg_price = 0 THEN NULL
            ELSE round((avg_price - prev_avg_price) / prev_avg_price * 100 * 100) / 100 + 0.0 END AS pct_change FROM pairs)
SELECT * FROM chg WHERE NOT isnan(pct_change) AND abs(pct_change) >= 10.0
