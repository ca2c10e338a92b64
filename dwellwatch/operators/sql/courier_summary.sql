, c AS (SELECT point, courier, count(*) AS n, max(days_at_point) AS max_days_at_point,
               count(*) FILTER (WHERE is_alert) AS n_alert
        FROM queued WHERE queue = 'com_ent' GROUP BY point, courier)
SELECT point, courier, n, max_days_at_point, CAST(sum(n) OVER (PARTITION BY point) AS BIGINT) AS point_n, n_alert
FROM c
