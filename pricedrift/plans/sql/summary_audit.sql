-- Per stored date: rows, groups, repeated keys, NULL keys and unusable averages.
WITH per_key AS (
  SELECT ingest_date, make, country, count(*) AS n,
         count(*) FILTER (WHERE make IS NULL OR country IS NULL) AS null_key,
         count(*) FILTER (WHERE avg_price IS NULL) AS null_avg,
         count(*) FILTER (WHERE isnan(avg_price)) AS nan_avg,
         count(*) FILTER (WHERE avg_price <= 0) AS nonpos
  FROM price_summary GROUP BY ingest_date, make, country
)
SELECT ingest_date, sum(n)::BIGINT AS rows, count(*) AS groups, (sum(n) - count(*))::BIGINT AS repeated_keys,
       sum(null_key)::BIGINT AS null_key_rows, sum(null_avg)::BIGINT AS null_avg_rows,
       sum(nan_avg)::BIGINT AS nan_avg_rows, sum(nonpos)::BIGINT AS nonpositive_avg_rows
FROM per_key GROUP BY ingest_date
