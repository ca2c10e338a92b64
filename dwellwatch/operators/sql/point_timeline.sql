, stays AS (
    SELECT point, snapshot_date, (SELECT d FROM as_of) - CAST(days_at_point AS INTEGER) AS inbound
    FROM banded WHERE point IS NOT NULL AND (SELECT d FROM as_of) - CAST(days_at_point AS INTEGER) <= snapshot_date
),
days AS (
    SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM parcels
)
SELECT day, p.point,
    count(*) FILTER (day BETWEEN inbound AND snapshot_date) AS on_hand,
    count(*) FILTER (inbound = day) AS arrived,
    count(*) FILTER (snapshot_date = day AND day < (SELECT max(day) FROM days)) AS gone,
    count(*) FILTER (day BETWEEN inbound + 14 AND snapshot_date) AS attention
FROM days, (SELECT DISTINCT point FROM stays) p JOIN stays s ON s.point = p.point
GROUP BY ALL
