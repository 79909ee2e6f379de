-- CSV landing rows the snapshot cannot use fully, with the first failing reason.
WITH r AS (
  SELECT object_key, landed_at, make, country, price,
         CASE WHEN make IS NULL OR make = '' THEN 'missing_make'
              WHEN country IS NULL OR country = '' THEN 'missing_country'
              WHEN price IS NULL OR regexp_full_match(price, '\s*') THEN 'missing_price'
              WHEN NOT regexp_matches(price, '^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$') THEN 'bad_price'
         END AS reason
  FROM listing_rows WHERE ends_with(lower(object_key), '.csv')
)
SELECT * FROM r WHERE reason IS NOT NULL
