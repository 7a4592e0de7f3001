WITH checked AS (
    SELECT 'journey_exports' AS table_name, row_no,
           source_journey_id IS NULL OR route_id IS NULL OR departure_epoch IS NULL OR arrival_epoch IS NULL
               AS null_field,
           EXISTS (FROM journey_exports other
                   WHERE other.row_no < this.row_no AND other.source_journey_id = this.source_journey_id)
               AS repeated_id,
           EXISTS (FROM journey_exports other
                   WHERE other.row_no < this.row_no AND other.route_id = this.route_id
                     AND other.departure_epoch = this.departure_epoch AND other.arrival_epoch = this.arrival_epoch)
               AS repeated_key,
           route_id IS NOT NULL AND NOT EXISTS (FROM routes WHERE routes.route_id = this.route_id)
               AS unknown_parent
    FROM journey_exports this
    UNION ALL
    SELECT 'offer_exports', row_no,
           source_offer_id IS NULL OR source_journey_id IS NULL OR scrape_epoch IS NULL,
           EXISTS (FROM offer_exports other
                   WHERE other.row_no < this.row_no AND other.source_offer_id = this.source_offer_id),
           EXISTS (FROM offer_exports other
                   WHERE other.row_no < this.row_no AND other.source_journey_id = this.source_journey_id
                     AND other.scrape_epoch = this.scrape_epoch),
           source_journey_id IS NOT NULL
           AND NOT EXISTS (FROM journey_exports parent WHERE parent.source_journey_id = this.source_journey_id)
    FROM offer_exports this
)
SELECT table_name, row_no, violation
FROM checked UNPIVOT (is_broken FOR violation IN (null_field, repeated_id, repeated_key, unknown_parent))
WHERE is_broken
