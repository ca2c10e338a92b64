SELECT DISTINCT file_name,
    coalesce(nullif(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}'), ''),
             nullif(regexp_extract(file_name, '(?i)\d{1,2}_\d{1,2}_A_\d{1,2}_\d{1,2}'), ''),
             regexp_replace(file_name, '\.[^.]*$', '')) AS period
FROM export_rows
