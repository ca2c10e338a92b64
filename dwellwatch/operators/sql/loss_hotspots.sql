, marked AS (
    SELECT waybill, coalesce(reason IN (SELECT reason FROM incident_rules WHERE NOT chased), false) AS is_lost,
        client, merchant, sender_city, hub1_center, point, courier, dest_city
    FROM parcels
),
long AS (
    SELECT waybill, is_lost, factor, trim(value, ' ') AS value,
        list_position(['client', 'merchant', 'sender_city', 'hub1_center', 'point', 'courier', 'dest_city'], factor) AS i
    FROM (UNPIVOT marked ON client, merchant, sender_city, hub1_center, point, courier, dest_city
          INTO NAME factor VALUE value)
    WHERE trim(value, ' ') <> ''
),
grouped AS (
    SELECT factor AS factor1, value AS value1, NULL AS factor2, NULL AS value2, is_lost FROM long
    UNION ALL
    SELECT a.factor, a.value, b.factor, b.value, a.is_lost FROM long a JOIN long b ON a.waybill = b.waybill AND a.i < b.i
),
share AS (SELECT avg(is_lost::INT) AS p FROM marked)
SELECT factor1, value1, factor2, value2, count(*) AS parcels, count(*) FILTER (is_lost) AS lost,
    count(*) * any_value(p) AS expected,
    round((lost - expected) / nullif(sqrt(expected * (1 - any_value(p))), 0), 4) AS score
FROM grouped, share GROUP BY factor1, value1, factor2, value2 HAVING lost > 0
