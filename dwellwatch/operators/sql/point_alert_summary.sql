, k AS (SELECT queue, point, reason_label, count(*) AS k FROM queued
        WHERE queue <> 'other' AND is_alert GROUP BY ALL)
SELECT queue, point, sum(k) AS n_alert,
    string_agg(reason_label || ' (' || k || 'x)', ', ' ORDER BY k DESC, reason_label) AS summary
FROM k GROUP BY queue, point
