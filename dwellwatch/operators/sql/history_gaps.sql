, days AS (
    SELECT CAST(unnest(generate_series(min(snapshot_date) + 1, max(snapshot_date) - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM backlog_history HAVING max(snapshot_date) - min(snapshot_date) > 1
),
missing AS (SELECT missing_date FROM days WHERE missing_date NOT IN (SELECT snapshot_date FROM backlog_history)),
runs AS (SELECT missing_date, missing_date - CAST(row_number() OVER (ORDER BY missing_date) AS INTEGER) AS grp FROM missing)
SELECT missing_date, CAST(isodow(missing_date) AS INTEGER) AS weekday,
    CAST(count(*) OVER (PARTITION BY grp) AS INTEGER) AS gap_len
FROM runs
