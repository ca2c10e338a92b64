, c AS (SELECT merchant AS merchant, count(*) AS n FROM reg WHERE merchant IS NOT NULL GROUP BY 1)
SELECT merchant, n, CAST(row_number() OVER (ORDER BY n DESC, merchant) AS INTEGER) AS rank FROM c
QUALIFY rank <= 15
