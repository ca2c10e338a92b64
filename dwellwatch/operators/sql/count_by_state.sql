, c AS (SELECT point_state AS point_state, count(*) AS n FROM reg WHERE point_state IS NOT NULL GROUP BY 1)
SELECT point_state, n, CAST(row_number() OVER (ORDER BY n DESC, point_state) AS INTEGER) AS rank FROM c

