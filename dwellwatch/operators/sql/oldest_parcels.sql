SELECT CAST(row_number() OVER (ORDER BY days_at_point DESC NULLS LAST, waybill) AS INTEGER) AS rank,
    waybill, point, supervisor, status, merchant, reason, days_idle, days_at_point, band
FROM reg QUALIFY rank <= 200
