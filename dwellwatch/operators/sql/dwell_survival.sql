, stays AS (
    SELECT point_state, snapshot_date < (SELECT max(snapshot_date) FROM parcels) AS gone,
        CAST(snapshot_date - ((SELECT d FROM as_of) - CAST(days_at_point AS INTEGER)) AS INTEGER) AS days
    FROM banded WHERE (SELECT d FROM as_of) - CAST(days_at_point AS INTEGER) <= snapshot_date
),
counted AS (
    SELECT s.point_state, s.days, count(*) AS n_left,
        (SELECT count(*) FROM stays r
         WHERE r.point_state IS NOT DISTINCT FROM s.point_state AND r.days >= s.days) AS at_risk
    FROM stays s WHERE gone GROUP BY ALL
)
SELECT point_state, days, at_risk, n_left,
    product(1 - n_left / at_risk) OVER (PARTITION BY point_state ORDER BY days) AS still_there
FROM counted
