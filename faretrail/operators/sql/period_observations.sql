-- The priced observations of the report period.
SELECT * FROM {{observations}} SEMI JOIN {{filter_priced_offers}} USING (offer_id)
