, ranked AS (
    SELECT 'total' AS panel, CAST(NULL AS VARCHAR) AS label, count(*) AS n, 1 AS rank FROM reg
    UNION ALL
    SELECT 'band', band, count(*),
        CASE band WHEN '0 a 4 dias' THEN 1 WHEN '05 a 13 dias' THEN 2
                  WHEN '14 a 20 dias (Crítico)' THEN 3 ELSE 4 END
    FROM reg WHERE band IS NOT NULL GROUP BY band
    UNION ALL
    SELECT 'state', point_state, n, row_number() OVER (ORDER BY n DESC, point_state)
    FROM (SELECT point_state, count(*) AS n FROM reg WHERE point_state IS NOT NULL GROUP BY 1)
    UNION ALL
    SELECT 'supervisor', s, n, row_number() OVER (ORDER BY n DESC, s)
    FROM (SELECT coalesce(supervisor, '(sem resp.)') AS s, count(*) AS n FROM reg GROUP BY 1)
    UNION ALL
    SELECT 'point', point, n, r FROM (
        SELECT point, n, row_number() OVER (ORDER BY n DESC, point) AS r
        FROM (SELECT point, count(*) AS n FROM reg WHERE point IS NOT NULL GROUP BY 1)) WHERE r <= 15
    UNION ALL
    SELECT 'courier', courier, n, r FROM (
        SELECT courier, n, row_number() OVER (ORDER BY n DESC, courier) AS r
        FROM (SELECT courier, count(*) AS n FROM reg WHERE courier IS NOT NULL GROUP BY 1)) WHERE r <= 15
)
SELECT panel, label, n, CAST(rank AS INTEGER) AS rank FROM ranked
