SELECT q.queue, count(x.queue) AS n
FROM (VALUES ('com_ent'), ('recebido'), ('armaz'), ('rota_sr'), ('anom_sr'), ('other')) q(queue)
LEFT JOIN queued x ON x.queue = q.queue GROUP BY q.queue
