WITH tickets AS (
    SELECT * FROM {{observed_fares}} JOIN routes USING (route_id) WHERE origin_id <> destination_id
), through AS (
    SELECT route_id, origin_id, destination_id, scrape_ts, travel_date, min(cents) AS direct_cents
    FROM tickets
    GROUP BY ALL
), splits AS (
    SELECT one.origin_id, two.destination_id, scrape_ts, travel_date,
           one.cents + two.cents AS cents, one.destination_id AS via_id
    FROM tickets one JOIN tickets two USING (scrape_ts, travel_date)
    WHERE two.origin_id = one.destination_id AND epoch(two.departure) - epoch(one.arrival) BETWEEN 300 AND 7200
)
SELECT route_id, scrape_ts, travel_date, direct_cents, min(cents) AS split_cents,
       first(via_id ORDER BY cents, via_id) AS via_id
FROM through JOIN splits USING (origin_id, destination_id, scrape_ts, travel_date)
WHERE cents < direct_cents
GROUP BY ALL
