WITH RECURSIVE tokens AS (
    SELECT journey_id, route_id, token FROM journeys
    UNION
    SELECT journey_id, route_id, document ->> '$.refreshToken'
    FROM {{observations}} JOIN {{stored_documents}} USING (offer_id)
), links AS (
    SELECT DISTINCT one.journey_id AS source, other.journey_id AS target
    FROM tokens one JOIN tokens other USING (route_id, token)
    WHERE token <> ''
), reach(journey_id, route_id, relative) AS (
    SELECT journey_id, route_id, journey_id FROM journeys
    UNION
    SELECT journey_id, route_id, target FROM reach JOIN links ON source = relative
)
SELECT journey_id, route_id, min(relative) AS lineage_id, count(*) AS lineage_size FROM reach GROUP BY ALL
