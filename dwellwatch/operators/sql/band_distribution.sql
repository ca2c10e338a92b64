, c AS (SELECT band, count(*) AS n FROM reg WHERE band IS NOT NULL GROUP BY band)
SELECT band, n, 100.0 * n / sum(n) OVER () AS pct,
    CASE band WHEN '0 a 4 dias' THEN 1 WHEN '05 a 13 dias' THEN 2
              WHEN '14 a 20 dias (Crítico)' THEN 3 ELSE 4 END AS band_order
FROM c
