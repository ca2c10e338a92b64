SELECT queue, point,
    CAST(row_number() OVER (PARTITION BY queue, point ORDER BY days_at_point DESC NULLS LAST, waybill) AS INTEGER) AS pos,
    CASE WHEN queue = 'com_ent' THEN courier END AS courier, waybill, urgency, days_at_point,
    days_overdue, reason_label, due_at, dest_city, dest_state, status
FROM queued WHERE queue <> 'other'
