-- Rows of the latest stored date, exactly as stored.
SELECT make, country, avg_price FROM price_summary WHERE ingest_date = (SELECT max(ingest_date) FROM price_summary)
