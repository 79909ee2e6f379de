-- Bucket and decoded key of every record of every notification.
WITH r AS (
  SELECT notice_id, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS rec,
         generate_subscripts(CAST(json_extract(payload, '$.Records') AS JSON[]), 1) AS record_no
  FROM upload_notices
  WHERE json_valid(payload) AND json_type(payload, '$.Records') = 'ARRAY'
)
SELECT notice_id, CAST(record_no AS INTEGER) AS record_no,
       json_extract_string(rec, '$.s3.bucket.name') AS bucket,
       url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS key
FROM r
