SELECT point, min(point_state) AS point_state, count(*) AS n,
    count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) AS n_attention
FROM cur WHERE point IS NOT NULL AND supervisor IS NULL GROUP BY point
