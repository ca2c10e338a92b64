SELECT point, count(*) AS parcels,
    count(DISTINCT courier) FILTER (WHERE courier IS NOT NULL AND courier <> '') AS couriers
FROM reg WHERE point IS NOT NULL GROUP BY point
