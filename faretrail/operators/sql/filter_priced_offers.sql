SELECT * EXCLUDE (payload)
FROM offers
WHERE price IS NOT NULL
  AND scrape_ts BETWEEN TIMESTAMPTZ '2026-06-04 00:00:00+02' AND TIMESTAMPTZ '2026-07-05 23:59:59+02'
