-- Per CSV object whose key names an export date: landing date and lag in days.
WITH o AS (
  SELECT object_key, max(landed_at) AS landed_at, count(*) AS data_rows
  FROM listing_rows WHERE ends_with(lower(object_key), '.csv') GROUP BY object_key
),
d AS (
  SELECT object_key,
         TRY_CAST(regexp_extract(object_key, '(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
                  regexp_extract(object_key, '(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
                  regexp_extract(object_key, '(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS DATE) AS export_date,
         CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on,
         data_rows
  FROM o
)
SELECT object_key, export_date, landed_on, CAST(landed_on - export_date AS INTEGER) AS lag_days, data_rows
FROM d WHERE export_date IS NOT NULL
