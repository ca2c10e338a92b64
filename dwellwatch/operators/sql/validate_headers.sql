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
, problems AS (
    SELECT file_name, received_at, header, 'missing' AS problem, CAST(count(*) AS INTEGER) AS n
    FROM res WHERE cell_index IS NULL GROUP BY ALL
    UNION ALL
    SELECT file_name, received_at, header, 'unknown', CAST(count(*) AS INTEGER)
    FROM hcells
    WHERE header IS NOT NULL
      AND regexp_replace(header, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]', '', 'g') <> ''
      AND header NOT IN (SELECT header FROM column_contract)
    GROUP BY ALL)
SELECT p.file_name, p.received_at, p.header, p.problem, p.n, r.rejected
FROM problems p JOIN rej r USING (file_name, received_at)
