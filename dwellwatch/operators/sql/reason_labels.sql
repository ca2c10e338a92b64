SELECT reason,
    CASE WHEN reason IS NULL OR reason = '' THEN '—'
         ELSE coalesce((SELECT alert_label FROM alerts l WHERE l.reason = regexp_replace(r.reason,
              '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$',
              '', 'g')), reason) END AS reason_label,
    n
FROM (SELECT reason, count(*) AS n FROM parcels GROUP BY reason) r
