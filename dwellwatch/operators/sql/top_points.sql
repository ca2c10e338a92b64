, c AS (SELECT point AS point, count(*) AS n FROM reg WHERE point IS NOT NULL GROUP BY 1)
SELECT point, n, CAST(row_number() OVER (ORDER BY n DESC, point) AS INTEGER) AS rank FROM c
QUALIFY rank <= 15
