SELECT (SELECT d FROM as_of) + CAST(k AS INTEGER) AS report_date, supervisor,
    count(*) FILTER (days_at_point + k BETWEEN 14 AND 20) AS critical,
    count(*) FILTER (days_at_point + k > 20) AS lost,
    count(*) FILTER (days_at_point + k = 14) AS turns_critical,
    count(*) FILTER (days_at_point + k = 21) AS turns_lost
FROM reg, (SELECT unnest(range(1, 15)) AS k)
WHERE days_at_point IS NOT NULL
GROUP BY ALL
