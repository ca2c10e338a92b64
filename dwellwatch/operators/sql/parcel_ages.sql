SELECT waybill, days_at_point, days_idle, days_overdue, band,
    CASE WHEN days_idle IS NULL THEN NULL WHEN days_idle <= 2 THEN '0 a 2 dias'
         WHEN days_idle <= 5 THEN '3 a 5 dias' WHEN days_idle <= 10 THEN '6 a 10 dias'
         ELSE 'Mais de 10 dias' END AS idle_band,
    coalesce(band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)'), false) AS needs_attention
FROM banded
