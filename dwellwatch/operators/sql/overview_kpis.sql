SELECT count(*) AS total, avg(days_idle) AS avg_days_idle, avg(days_at_point) AS avg_days_at_point,
    count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) AS n_attention,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (
        WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) / count(*) END AS pct_attention
FROM reg
