, moments AS (
    UNPIVOT (SELECT waybill, COLUMNS('.*_at$') FROM parcels)
    ON COLUMNS(* EXCLUDE (waybill, imported_at, last_scan_at, due_at, closed_loop_due_at)) INTO NAME step VALUE text
),
steps AS (
    SELECT waybill, step, position, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS passed
    FROM moments JOIN column_contract ON column_name = step
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
),
pairs AS (
    SELECT step AS from_step, lead(step) OVER w AS to_step, epoch(lead(passed) OVER w - passed) / 3600 AS hours
    FROM steps WHERE passed IS NOT NULL WINDOW w AS (PARTITION BY waybill ORDER BY passed, position)
)
SELECT from_step, to_step, count(*) AS parcels, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM pairs GROUP BY ALL
