WITH levels AS (
    SELECT route_id, lead_week, date_trunc('week', timezone('Europe/Berlin', scrape_ts))::DATE AS week_start,
           geomean(price) AS level
    FROM {{observed_fares}}
    WHERE days_in_advance BETWEEN 0 AND 70
    GROUP BY route_id, lead_week, week_start
), links AS (
    SELECT this.week_start, count(earlier.level) AS matched_cells,
           coalesce(geomean(this.level / earlier.level), 1) AS link
    FROM levels this
    LEFT JOIN levels earlier
      ON earlier.route_id = this.route_id AND earlier.lead_week = this.lead_week
     AND earlier.week_start = this.week_start - 7
    GROUP BY this.week_start
)
SELECT *, 100 * product(link) OVER (ORDER BY week_start) AS index_value FROM links
