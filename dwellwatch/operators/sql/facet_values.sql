SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS pos
FROM (
    SELECT DISTINCT 'point' AS facet, point AS value FROM cur WHERE point IS NOT NULL
    UNION ALL SELECT DISTINCT 'supervisor', supervisor FROM cur WHERE supervisor IS NOT NULL
    UNION ALL SELECT DISTINCT 'status', status FROM cur WHERE status IS NOT NULL
    UNION ALL SELECT DISTINCT 'merchant', merchant FROM cur WHERE merchant IS NOT NULL
    UNION ALL SELECT DISTINCT 'client', client FROM cur WHERE client IS NOT NULL
    UNION ALL SELECT * FROM (VALUES ('point_state', 'AM'), ('point_state', 'AP'),
                                    ('point_state', 'PA'), ('point_state', 'RR'))
    UNION ALL SELECT DISTINCT 'worklist_supervisor', supervisor FROM point_supervisors
              WHERE supervisor IS NOT NULL
) v
