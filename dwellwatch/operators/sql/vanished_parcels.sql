SELECT b.waybill, b.point, s.supervisor, b.point_state, b.status, b.reason,
    b.snapshot_date AS last_seen,
    CAST((SELECT d FROM as_of) - b.snapshot_date AS INTEGER) AS days_since_seen,
    b.days_at_point, b.band
FROM banded b LEFT JOIN sup s ON s.point = b.point
WHERE b.snapshot_date < (SELECT max(snapshot_date) FROM parcels)
