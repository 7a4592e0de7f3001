SELECT journey_id, route_id, floor(epoch(departure))::BIGINT AS departure_epoch,
       floor(epoch(arrival))::BIGINT AS arrival_epoch, token
FROM journeys
