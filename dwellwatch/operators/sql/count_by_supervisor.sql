, c AS (SELECT coalesce(supervisor, '(sem resp.)') AS supervisor, count(*) AS n FROM reg WHERE true GROUP BY 1)
SELECT supervisor, n, CAST(row_number() OVER (ORDER BY n DESC, supervisor) AS INTEGER) AS rank FROM c

