SELECT queue, point, count(*) AS total, coalesce(min(supervisor), '—') AS supervisor,
    count(*) FILTER (WHERE coalesce(days_overdue, 0) >= 14) AS critical,
    max(days_at_point) AS max_days_at_point,
    CASE WHEN count(*) FILTER (WHERE coalesce(days_overdue, 0) >= 14) = count(*) THEN '🔴'
         WHEN 2 * count(*) FILTER (WHERE coalesce(days_overdue, 0) >= 14) > count(*) THEN '🟠'
         ELSE '🟡' END AS severity,
    count(*) >= 3 AS expanded
FROM queued WHERE queue <> 'other' GROUP BY queue, point
