, bands(band, band_order) AS (VALUES ('0 a 4 dias', 1), ('05 a 13 dias', 2),
    ('14 a 20 dias (Crítico)', 3), ('Mais de 20 (Extravio)', 4)),
counts AS (SELECT coalesce(supervisor, '(sem responsável)') AS supervisor, band, count(*) AS n
           FROM reg WHERE band IS NOT NULL GROUP BY ALL),
sups AS (SELECT supervisor, sum(n) AS sup_total,
                row_number() OVER (ORDER BY sum(n) DESC, supervisor) AS sup_rank
         FROM counts GROUP BY supervisor)
SELECT s.supervisor, b.band, coalesce(c.n, 0) AS n, CAST(s.sup_total AS BIGINT) AS sup_total,
    CAST(s.sup_rank AS INTEGER) AS sup_rank, b.band_order
FROM sups s CROSS JOIN bands b LEFT JOIN counts c ON c.supervisor = s.supervisor AND c.band = b.band
