, p AS (
    SELECT point,
        count(waybill) FILTER (WHERE band = '0 a 4 dias') AS d0_4,
        count(waybill) FILTER (WHERE band = '05 a 13 dias') AS d5_13,
        count(waybill) FILTER (WHERE band = '14 a 20 dias (Crítico)') AS critical,
        count(waybill) FILTER (WHERE band = 'Mais de 20 (Extravio)') AS lost,
        count(waybill) FILTER (WHERE band = 'Sem data') AS undated,
        min(supervisor) AS supervisor,
        count(*) FILTER (WHERE has_courier) AS with_courier,
        count(*) FILTER (WHERE NOT has_courier) AS without_courier
    FROM chase GROUP BY point)
SELECT point, d0_4, d5_13, critical, lost, undated, d0_4 + d5_13 + critical + lost + undated AS total,
    supervisor, with_courier, without_courier,
    CAST(row_number() OVER (ORDER BY d0_4 + d5_13 + critical + lost + undated DESC, point) AS INTEGER) AS rank
FROM p
