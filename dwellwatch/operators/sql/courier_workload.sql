SELECT courier, count(*) AS parcels, count(DISTINCT point) AS points,
    max(days_at_point) AS max_days_at_point,
    count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) AS n_attention,
    count(*) FILTER (WHERE is_alert) AS n_alert
FROM chase WHERE has_courier GROUP BY courier
