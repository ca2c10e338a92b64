SELECT snapshot_date, count(*) AS n,
    count(*) FILTER (WHERE point_state IN ('AM', 'AP', 'PA', 'RR')) AS regional,
    count(DISTINCT source_file) AS files,
    snapshot_date = (SELECT max(snapshot_date) FROM parcels) AS is_latest,
    CAST((SELECT max(snapshot_date) FROM parcels) - snapshot_date AS INTEGER) AS days_before_latest
FROM parcels GROUP BY snapshot_date
