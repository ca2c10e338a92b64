SELECT waybill, days_overdue,
    CASE WHEN days_overdue IS NULL THEN '⚠️ S/ prazo'
         WHEN days_overdue >= 30 THEN '🔴 ' || days_overdue || 'd — CRÍTICO'
         WHEN days_overdue >= 14 THEN '🟠 ' || days_overdue || 'd — Alto'
         WHEN days_overdue >= 5 THEN '🟡 ' || days_overdue || 'd — Médio'
         WHEN days_overdue >= 0 THEN '🟢 ' || days_overdue || 'd — Baixo'
         ELSE '⏳ dentro do prazo (' || abs(days_overdue) || 'd)' END AS urgency
FROM aged
