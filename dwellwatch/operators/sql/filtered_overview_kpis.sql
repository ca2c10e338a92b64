SELECT count(*) AS total, avg(days_idle) AS avg_days_idle, avg(days_at_point) AS avg_days_at_point,
    count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) AS n_attention,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (
        WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) / count(*) END AS pct_attention,
    count(*) FILTER (WHERE band = '0 a 4 dias') AS d0_4,
    count(*) FILTER (WHERE band = '05 a 13 dias') AS d5_13,
    count(*) FILTER (WHERE band = '14 a 20 dias (Crítico)') AS critical,
    count(*) FILTER (WHERE band = 'Mais de 20 (Extravio)') AS lost,
    count(*) FILTER (WHERE band IS NULL) AS undated
FROM reg WHERE point_state IN ('PA', 'AM') AND status IN ('Em rota de entrega', 'Recebido no ponto de entrega')
