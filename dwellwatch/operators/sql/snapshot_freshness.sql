SELECT max(snapshot_date) AS latest,
    CAST((SELECT d FROM as_of) - max(snapshot_date) AS INTEGER) AS age_days,
    CASE WHEN max(snapshot_date) IS NULL THEN 'empty'
         WHEN (SELECT d FROM as_of) - max(snapshot_date) = 0 THEN 'today' ELSE 'stale' END AS status,
    count(*) FILTER (WHERE snapshot_date = (SELECT max(snapshot_date) FROM parcels)) AS rows_latest
FROM parcels
