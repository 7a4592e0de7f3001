-- The observations with a positive price in euros.
SELECT *, round(price * 100)::BIGINT AS cents FROM {{observations}} WHERE price > 0 AND currency = 'EUR'
