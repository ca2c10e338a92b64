, c AS (SELECT CASE WHEN days_idle <= 2 THEN '0 a 2 dias' WHEN days_idle <= 5 THEN '3 a 5 dias'
                    WHEN days_idle <= 10 THEN '6 a 10 dias' ELSE 'Mais de 10 dias' END AS idle_band,
               count(*) AS n
        FROM reg WHERE days_idle IS NOT NULL GROUP BY 1)
SELECT idle_band, n, CASE idle_band WHEN '0 a 2 dias' THEN 1 WHEN '3 a 5 dias' THEN 2
                                    WHEN '6 a 10 dias' THEN 3 ELSE 4 END AS band_order
FROM c
