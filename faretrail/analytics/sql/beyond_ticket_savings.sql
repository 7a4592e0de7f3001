WITH fares AS (SELECT * EXCLUDE (payload) FROM {{observed_fares}} JOIN routes USING (route_id)),
direct AS (
    SELECT route_id, origin_id, destination_id, scrape_ts, travel_date, min(cents) AS direct_cents FROM fares GROUP BY ALL
), changing AS (
    SELECT origin_id, scrape_ts, travel_date,
           cents AS beyond_cents, offer_id AS beyond_offer_id, fares.destination_id AS beyond_destination_id,
           unnest([ride ->> '$.destination.id' FOR ride IN rides[1:len(rides) - 1]]) AS destination_id
    FROM fares JOIN {{stored_documents}} USING (offer_id)
)
SELECT route_id, scrape_ts, travel_date, direct_cents, beyond_cents, beyond_offer_id, beyond_destination_id
FROM direct JOIN changing USING (origin_id, destination_id, scrape_ts, travel_date)
WHERE beyond_destination_id <> destination_id AND beyond_cents < direct_cents
QUALIFY row_number() OVER (PARTITION BY route_id, scrape_ts, travel_date ORDER BY beyond_cents, beyond_offer_id) = 1
