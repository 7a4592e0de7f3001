WITH kept AS (
    SELECT * FROM {{observed_fares}} WHERE days_in_advance BETWEEN 0 AND 70
), decisions AS (
    SELECT this.offer_id, this.route_id, this.lead_week, this.price,
           min(later.price) AS later_low, arg_max(later.price, later.scrape_ts) AS end_price
    FROM kept this JOIN kept later ON later.journey_id = this.journey_id AND later.scrape_ts > this.scrape_ts
    GROUP BY ALL
)
SELECT route_id, lead_week, count(*) AS decisions, count(*) FILTER (later_low < price) AS cheaper_later,
       count(*) FILTER (end_price > price) AS dearer_at_end, avg(end_price / price) AS mean_end_ratio
FROM decisions
GROUP BY ALL
