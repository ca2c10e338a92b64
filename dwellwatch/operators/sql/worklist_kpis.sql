SELECT count(*) AS total, count(*) FILTER (WHERE has_courier) AS with_courier,
    count(*) FILTER (WHERE NOT has_courier) AS without_courier,
    count(*) FILTER (WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')) AS n_attention,
    count(*) FILTER (WHERE is_alert) AS n_alert
FROM chase
