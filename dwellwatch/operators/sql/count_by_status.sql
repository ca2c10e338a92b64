, c AS (SELECT status AS status, count(*) AS n FROM reg WHERE status IS NOT NULL GROUP BY 1)
SELECT status, n, CAST(row_number() OVER (ORDER BY n DESC, status) AS INTEGER) AS rank FROM c

