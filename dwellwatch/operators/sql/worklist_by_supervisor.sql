SELECT point, supervisor, status, courier, waybill, dest_city, dest_state, due_at, last_scan_at, last_scan, reason, days_overdue, days_at_point, band, urgency, reason_label, has_courier FROM chase
WHERE supervisor IN (SELECT DISTINCT supervisor FROM point_supervisors WHERE supervisor IS NOT NULL ORDER BY supervisor LIMIT 2)
