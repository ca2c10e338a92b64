, c AS (SELECT courier AS courier, count(*) AS n FROM reg WHERE courier IS NOT NULL GROUP BY 1)
SELECT courier, n, CAST(row_number() OVER (ORDER BY n DESC, courier) AS INTEGER) AS rank FROM c
QUALIFY rank <= 15
