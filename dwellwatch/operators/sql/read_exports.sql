SELECT file_name, received_at,
    CAST(row_number() OVER (ORDER BY received_at, file_name) AS INTEGER) AS load_order,
    CAST(received_at AS DATE) AS load_date,
    CAST(max(CASE WHEN row_num = 0 THEN len(cells) END) AS INTEGER) AS header_cells,
    count(*) FILTER (WHERE row_num >= 1) AS data_rows,
    CAST(coalesce(max(CASE WHEN row_num >= 1 THEN len(cells) END), 0) AS INTEGER) AS max_width
FROM export_rows GROUP BY file_name, received_at
