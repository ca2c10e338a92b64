, rows AS (SELECT * FROM queued WHERE queue = 'com_ent'),
per_courier AS (
    SELECT point, courier, count(*) AS n, max(days_at_point) AS m,
        count(*) FILTER (WHERE is_alert) AS n_alert, count(*) FILTER (WHERE NOT is_alert) AS n_other
    FROM rows GROUP BY point, courier),
per_point AS (SELECT point, count(*) AS n, min(supervisor) AS sup FROM rows GROUP BY point),
lines AS (
    SELECT 0 AS b, point AS p, 0 AS l, NULL AS c, 0 AS s, NULL AS d, NULL AS w,
        chr(10) || '📍 *' || point || '* — ' || n || ' pedido(s) | Sup: ' || coalesce(sup, '—') AS line
    FROM per_point
    UNION ALL
    SELECT 0, point, 1, courier, 0, NULL, NULL,
        chr(10) || '  👤 *' || courier || '* — ' || n || ' pedido(s) · max '
        || CASE WHEN m IS NULL THEN 's/ data' ELSE m || 'd no DSP' END
    FROM per_courier
    UNION ALL
    SELECT 0, point, 1, courier, 1, NULL, NULL, '    ⚠️ *Casos críticos:*' FROM per_courier WHERE n_alert > 0
    UNION ALL
    SELECT 0, point, 1, courier, 2, days_at_point, waybill,
        '    🚨 ' || waybill || ' · ' || CASE WHEN days_at_point IS NULL THEN '—' ELSE days_at_point || 'd' END
        || ' · ' || alert_label
    FROM rows WHERE is_alert
    UNION ALL
    SELECT 0, point, 1, courier, 3, NULL, NULL, '    ' || repeat('─', 9) FROM per_courier WHERE n_alert > 0 AND n_other > 0
    UNION ALL
    SELECT 0, point, 1, courier, 4, days_at_point, waybill,
        '    • ' || waybill || ' · ' || CASE WHEN days_at_point IS NULL THEN '—' ELSE days_at_point || 'd' END
    FROM rows WHERE NOT is_alert
    UNION ALL SELECT 1, NULL, 0, NULL, 0, NULL, NULL, chr(10) || repeat('─', 35)
    UNION ALL SELECT 1, NULL, 1, NULL, 0, NULL, NULL, '⏰ Aguardo posicionamento até *18h de hoje*.'
    UNION ALL SELECT 1, NULL, 2, NULL, 0, NULL, NULL, 'Confirme o recebimento e informe o status de cada pedido.'
)
SELECT CAST(row_number() OVER (ORDER BY b, p NULLS FIRST, l, c NULLS FIRST, s, d DESC NULLS LAST, w NULLS FIRST) AS INTEGER) AS line_no, line
FROM lines
