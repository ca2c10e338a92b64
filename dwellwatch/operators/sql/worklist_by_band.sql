SELECT point, supervisor, status, courier, waybill, dest_city, dest_state, due_at, last_scan_at, last_scan, reason, days_overdue, days_at_point, band, urgency, reason_label, has_courier FROM chase WHERE band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)')
