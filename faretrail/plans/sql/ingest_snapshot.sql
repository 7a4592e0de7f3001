SELECT route_id, departure, arrival, scrape_ts, price, currency, false AS is_new FROM {{observations}}
UNION ALL
SELECT *, true FROM {{insert_offers}}
