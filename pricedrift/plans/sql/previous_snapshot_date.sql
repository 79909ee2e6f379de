-- Latest stored snapshot date strictly before 2026-06-30.
SELECT max(ingest_date) AS prev_day FROM price_summary WHERE ingest_date < DATE '2026-06-30'
