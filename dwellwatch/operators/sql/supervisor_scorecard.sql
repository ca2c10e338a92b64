SELECT coalesce(supervisor, '(sem responsável)') AS supervisor, count(*) AS parcels,
    count(DISTINCT point) AS points,
    count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) AS n_attention,
    count(*) FILTER (WHERE reason IN (SELECT reason FROM alerts)) AS n_alert,
    avg(days_at_point) AS avg_days_at_point, avg(days_idle) AS avg_days_idle,
    100.0 * count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) / count(*) AS pct_attention
FROM reg GROUP BY 1
