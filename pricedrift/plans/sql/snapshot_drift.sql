-- Per stored date: stored means against a recomputation from the landing rows.
WITH csv AS (
  SELECT object_key, landed_at,
         NULLIF(make, '') AS make,
         NULLIF(country, '') AS country,
         TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS price
  FROM listing_rows
  WHERE ends_with(lower(object_key), '.csv')
),
dates AS (SELECT DISTINCT ingest_date FROM price_summary),
rec AS (
  SELECT make, country, CAST(avg(price) AS DOUBLE) AS avg_price, dates.ingest_date
  FROM csv JOIN dates ON csv.landed_at < CAST(dates.ingest_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY make, country, dates.ingest_date
),
j AS (
  SELECT COALESCE(s.ingest_date, r.ingest_date) AS ingest_date, s.avg_price AS sv, r.avg_price AS rv,
         s.ingest_date IS NOT NULL AS in_s, r.ingest_date IS NOT NULL AS in_r
  FROM price_summary s FULL OUTER JOIN rec r
    ON s.ingest_date = r.ingest_date AND s.make IS NOT DISTINCT FROM r.make AND s.country IS NOT DISTINCT FROM r.country
),
k AS (
  SELECT *, COALESCE((sv IS NULL AND rv IS NULL) OR (isnan(sv) AND isnan(rv))
            OR (NOT isnan(sv) AND NOT isnan(rv) AND abs(sv - rv) <= 1e-9 * greatest(abs(sv), abs(rv), 1.0)), false) AS same
  FROM j
)
SELECT ingest_date,
       count(*) FILTER (WHERE in_s AND in_r AND same) AS matched,
       count(*) FILTER (WHERE in_s AND in_r AND NOT same) AS changed,
       count(*) FILTER (WHERE in_s AND NOT in_r) AS only_stored,
       count(*) FILTER (WHERE in_r AND NOT in_s) AS only_recomputed
FROM k GROUP BY ingest_date
