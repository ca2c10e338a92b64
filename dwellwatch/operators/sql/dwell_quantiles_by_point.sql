, d AS (SELECT point, days_at_point AS v,
               row_number() OVER (PARTITION BY point ORDER BY days_at_point) AS r,
               count(*) OVER (PARTITION BY point) AS n
        FROM reg WHERE point IS NOT NULL AND days_at_point IS NOT NULL)
SELECT point, max(n) AS n,
    CAST(max(v) FILTER (WHERE r = ceil(0.5 * n)) AS INTEGER) AS p50,
    CAST(max(v) FILTER (WHERE r = ceil(0.9 * n)) AS INTEGER) AS p90
FROM d GROUP BY point
