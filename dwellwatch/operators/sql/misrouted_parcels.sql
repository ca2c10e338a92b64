, placed AS (
    SELECT *, nullif(upper(trim(dest_state, ' ')), '') AS to_state, nullif(upper(trim(point_state, ' ')), '') AS at_state,
        nullif(upper(trim(point, ' ')), '') AS at_point
    FROM parcels
),
served AS (
    SELECT to_state, dest_city, at_point, count(*) AS n
    FROM placed WHERE to_state = at_state AND at_point IS NOT NULL AND trim(dest_city, ' ') <> '' GROUP BY ALL
)
SELECT waybill, point, dest_state, dest_city, coalesce(to_state <> at_state, false) AS wrong_state,
    coalesce(reason = 'Pacote não pertence à Base', false) AS reported,
    (SELECT arg_min(s.at_point, (-s.n, s.at_point)) FROM served s
     WHERE s.to_state = p.to_state AND s.dest_city = p.dest_city AND s.at_point IS DISTINCT FROM p.at_point) AS send_to
FROM placed p
WHERE snapshot_date = (SELECT max(snapshot_date) FROM parcels) AND (wrong_state OR reported)
