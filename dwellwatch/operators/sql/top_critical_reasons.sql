, c AS (SELECT reason AS reason, count(*) AS n FROM reg WHERE reason IS NOT NULL AND band IN ('14 a 20 dias (Crítico)', 'Mais de 20 (Extravio)') GROUP BY 1)
SELECT reason, n, CAST(row_number() OVER (ORDER BY n DESC, reason) AS INTEGER) AS rank FROM c
QUALIFY rank <= 10
