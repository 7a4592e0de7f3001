SELECT offer_id, scrape_ts, departure, days_in_advance FROM {{observations}}
