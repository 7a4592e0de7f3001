-- The sightings that go into the history, numbered in the order in which they were seen.
SELECT *, to_timestamp(floor(epoch(scrape_ts))) AS run,
       row_number() OVER (ORDER BY scrape_ts, travel_date, page_no, pos) AS seen_no
FROM {{chain_results}}
WHERE before_cutoff AND before_abort AND verdict = 'accepted'
