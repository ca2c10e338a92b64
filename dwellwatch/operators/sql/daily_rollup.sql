SELECT snapshot_date, count(*) AS total,
    count(*) FILTER (WHERE band = '0 a 4 dias') AS d0_4,
    count(*) FILTER (WHERE band = '05 a 13 dias') AS d5_13,
    count(*) FILTER (WHERE band = '14 a 20 dias (Crítico)') AS critical,
    count(*) FILTER (WHERE band = 'Mais de 20 (Extravio)') AS lost,
    avg(days_at_point) AS avg_days_at_point, avg(days_idle) AS avg_days_idle
FROM reg_cur GROUP BY snapshot_date
