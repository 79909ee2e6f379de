-- CSV objects whose lines, as a multiset, equal an earlier CSV object's lines.
WITH lines AS (
  SELECT object_key, landed_at, [listing_ref, make, model, year, country, price, mileage_km, notes] AS line
  FROM listing_rows WHERE ends_with(lower(object_key), '.csv')
),
o AS (
  SELECT object_key, max(landed_at) AS landed_at, count(*) AS data_rows, list_sort(list(line)) AS content
  FROM lines GROUP BY object_key
),
g AS (
  SELECT content, arg_min(object_key, (landed_at, object_key)) AS original_key, count(*) AS copies
  FROM o GROUP BY content
)
SELECT o.object_key, g.original_key, o.landed_at, o.data_rows
FROM o JOIN g ON o.content = g.content
WHERE g.copies > 1 AND o.object_key <> g.original_key
