-- Per landed object: CSV or not, latest landing instant, and usable row counts.
SELECT object_key,
       ends_with(lower(object_key), '.csv') AS is_csv,
       max(landed_at) AS landed_at,
       count(*) AS data_rows,
       count(TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS priced_rows,
       count(*) FILTER (WHERE make IS NOT NULL AND make <> '' AND country IS NOT NULL AND country <> '') AS keyed_rows
FROM listing_rows GROUP BY object_key
