SELECT snapshot_date, '0 a 4 dias' AS band, d0_4 AS n, total FROM backlog_history
UNION ALL SELECT snapshot_date, '05 a 13 dias', d5_13, total FROM backlog_history
UNION ALL SELECT snapshot_date, '14 a 20 dias (Crítico)', critical, total FROM backlog_history
UNION ALL SELECT snapshot_date, 'Mais de 20 (Extravio)', lost, total FROM backlog_history
