, hdr AS (SELECT file_name, received_at, cells FROM export_rows WHERE row_num = 0),
hcells AS (SELECT file_name, received_at, unnest(cells) AS header,
                  generate_subscripts(cells, 1) - 1 AS idx FROM hdr),
occ AS (SELECT *, row_number() OVER (PARTITION BY file_name, received_at, header ORDER BY idx) AS k
        FROM hcells WHERE header IS NOT NULL),
con AS (SELECT position, header, column_name,
               row_number() OVER (PARTITION BY header ORDER BY position) AS k FROM column_contract),
res AS (SELECT h.file_name, h.received_at, con.position, con.header, con.column_name,
               CAST(occ.idx AS INTEGER) AS cell_index
        FROM hdr h CROSS JOIN con
        LEFT JOIN occ ON occ.file_name = h.file_name AND occ.received_at = h.received_at
                     AND occ.header = con.header AND occ.k = con.k),
rej AS (SELECT file_name, received_at, bool_or(cell_index IS NULL) AS rejected
        FROM res GROUP BY file_name, received_at)
, inv AS (SELECT DISTINCT file_name, received_at, CAST(received_at AS DATE) AS load_date,
        coalesce(nullif(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}'), ''),
                 nullif(regexp_extract(file_name, '(?i)\d{1,2}_\d{1,2}_A_\d{1,2}_\d{1,2}'), ''),
                 regexp_replace(file_name, '\.[^.]*$', '')) AS period
    FROM export_rows)
SELECT i.file_name, i.received_at, i.period, i.load_date,
    CAST(i.load_date - try_cast(i.period AS DATE) AS INTEGER) AS days_late,
    coalesce(r.rejected, true) AS rejected
FROM inv i LEFT JOIN rej r USING (file_name, received_at)
WHERE regexp_full_match(i.period, '\d{4}-\d{2}-\d{2}') AND try_cast(i.period AS DATE) < i.load_date
