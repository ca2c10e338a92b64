, visits AS (
    SELECT hub1_center AS center, hub1_in_at AS a, hub1_out_at AS b FROM parcels
    UNION ALL SELECT hub2_center, hub2_in_at, hub2_out_at FROM parcels
    UNION ALL SELECT hub3_center, hub3_in_at, hub3_out_at FROM parcels
),
timed AS (
    SELECT center, epoch(try_strptime(b, '%Y-%m-%d %H:%M:%S') - try_strptime(a, '%Y-%m-%d %H:%M:%S')) / 3600 AS h
    FROM visits WHERE center IS NOT NULL
)
SELECT center, count(*) AS visits, count(*) FILTER (h >= 0) AS timed, avg(h) FILTER (h >= 0) AS avg_hours,
    median(h) FILTER (h >= 0) AS median_hours, max(h) FILTER (h >= 0) AS max_hours
FROM timed GROUP BY center
