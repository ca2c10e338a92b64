-- Shared definitions of the parcel views, prepended to every statement in
-- this folder.  {as_of} stands for the report date.
WITH as_of AS (SELECT DATE '{as_of}' AS d),
sup AS (
    SELECT point, min(supervisor) AS supervisor
    FROM point_supervisors WHERE supervisor IS NOT NULL GROUP BY point
),
aged AS (
    SELECT p.*,
        CASE WHEN p.inbound_at LIKE '--%' THEN NULL
             ELSE (SELECT d FROM as_of) - CAST(try_strptime(substr(p.inbound_at, 1, 10), '%Y-%m-%d') AS DATE)
        END AS days_at_point,
        (SELECT d FROM as_of) - CAST(try_strptime(substr(p.last_scan_at, 1, 10), '%Y-%m-%d') AS DATE) AS days_idle,
        (SELECT d FROM as_of) - CAST(try_strptime(substr(p.due_at, 1, 10), '%Y-%m-%d') AS DATE) AS days_overdue
    FROM parcels p
),
banded AS (
    SELECT a.*,
        CASE WHEN days_at_point IS NULL THEN NULL
             WHEN days_at_point <= 4 THEN '0 a 4 dias'
             WHEN days_at_point <= 13 THEN '05 a 13 dias'
             WHEN days_at_point <= 20 THEN '14 a 20 dias (Crítico)'
             ELSE 'Mais de 20 (Extravio)' END AS band
    FROM aged a
),
cur AS (
    SELECT b.*, s.supervisor
    FROM banded b LEFT JOIN sup s ON s.point = b.point
    WHERE b.snapshot_date = (SELECT max(snapshot_date) FROM parcels)
),
act AS (
    SELECT * FROM cur
    WHERE reason IS NULL OR reason NOT IN (SELECT reason FROM incident_rules WHERE resolved)
),
reg_cur AS (SELECT * FROM cur WHERE point_state IN ('AM', 'AP', 'PA', 'RR')),
reg AS (SELECT * FROM act WHERE point_state IN ('AM', 'AP', 'PA', 'RR')),
alerts AS (SELECT reason, alert_label FROM incident_rules WHERE alert_label IS NOT NULL),
wl AS (
    SELECT c.point, c.supervisor, c.status, c.courier, c.waybill, c.dest_city, c.dest_state,
        c.due_at, c.last_scan_at, c.last_scan, c.reason, c.days_overdue, c.days_at_point,
        coalesce(c.band, 'Sem data') AS band,
        CASE WHEN c.days_overdue IS NULL THEN '⚠️ S/ prazo'
             WHEN c.days_overdue >= 30 THEN '🔴 ' || c.days_overdue || 'd — CRÍTICO'
             WHEN c.days_overdue >= 14 THEN '🟠 ' || c.days_overdue || 'd — Alto'
             WHEN c.days_overdue >= 5 THEN '🟡 ' || c.days_overdue || 'd — Médio'
             WHEN c.days_overdue >= 0 THEN '🟢 ' || c.days_overdue || 'd — Baixo'
             ELSE '⏳ dentro do prazo (' || abs(c.days_overdue) || 'd)' END AS urgency,
        CASE WHEN c.reason IS NULL OR c.reason = '' THEN '—'
             ELSE coalesce((SELECT alert_label FROM alerts l
                            WHERE l.reason = regexp_replace(c.reason,
                              '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$',
                              '', 'g')), c.reason) END AS reason_label,
        (c.courier IS NOT NULL AND c.courier <> '') AS has_courier,
        (c.reason IN (SELECT reason FROM alerts)) IS TRUE AS is_alert,
        (SELECT alert_label FROM alerts l WHERE l.reason = c.reason) AS alert_label
    FROM cur c WHERE c.point IS NOT NULL
),
chase AS (
    SELECT * FROM wl
    WHERE reason IS NULL OR reason NOT IN (SELECT reason FROM incident_rules WHERE NOT chased)
),
queued AS (
    SELECT *, CASE WHEN has_courier THEN 'com_ent'
                   WHEN status = 'Recebido no ponto de entrega' THEN 'recebido'
                   WHEN status = 'Pacote armazenado' THEN 'armaz'
                   WHEN status = 'Em rota de entrega' THEN 'rota_sr'
                   WHEN status = 'Pedido com anomalia' THEN 'anom_sr'
                   ELSE 'other' END AS queue
    FROM chase
)
