-- Every landed CSV row, typed.
SELECT object_key, landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on,
       NULLIF(listing_ref, '') AS listing_ref, NULLIF(make, '') AS make, NULLIF(model, '') AS model,
       TRY_CAST(NULLIF(regexp_extract(year, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS year,
       NULLIF(country, '') AS country,
       TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS price,
       TRY_CAST(NULLIF(regexp_extract(mileage_km, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS mileage_km,
       NULLIF(notes, '') AS notes
FROM listing_rows
WHERE ends_with(lower(object_key), '.csv')
