"""Business rules of the parcel backlog: regions, age bands, labels and tokens.

The incident reasons themselves (which are resolved, which are still chased
and which raise an alert) live in the ``incident_rules`` table, so they can be
changed without touching code.  The values below are the fixed vocabulary the
reports are expressed in; they must match character for character, because
they are shown to people and compared against exported files.
"""

from __future__ import annotations

# States whose delivery points form the monitored region.
REGION_STATES = ("AM", "AP", "PA", "RR")

# Dwell bands (days since the parcel entered its delivery point), in business
# order, with the inclusive upper bound of each band; the last band is open.
DWELL_BANDS = (
    "0 a 4 dias",
    "05 a 13 dias",
    "14 a 20 dias (Crítico)",
    "Mais de 20 (Extravio)",
)
DWELL_BAND_LIMITS = (4, 13, 20)
# Band shown in the worklist for parcels without a usable inbound date.
UNDATED_BAND = "Sem data"
# The two bands that need attention: critical and presumed lost.
ATTENTION_BANDS = DWELL_BANDS[2:]
# Short column names used for the band counts in history and pivots.
BAND_COLUMNS = ("d0_4", "d5_13", "critical", "lost")

# Idle bands (days since the last tracking event), in business order.
IDLE_BANDS = ("0 a 2 dias", "3 a 5 dias", "6 a 10 dias", "Mais de 10 dias")
IDLE_BAND_LIMITS = (2, 5, 10)

# Cell texts that mean "no value" in an exported spreadsheet.
MISSING_TOKENS = (
    "", "N/A", "n/a", "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null",
    "NaN", "nan", "-NaN", "-nan", "None", "1.#IND", "1.#QNAN", "-1.#IND",
    "-1.#QNAN",
)

# Work queues of the chase worklist: parcels with a courier go to the courier
# queue whatever their status; the rest are split by exact status.
COURIER_QUEUE = "com_ent"
STATUS_QUEUES = (
    ("Recebido no ponto de entrega", "recebido"),
    ("Pacote armazenado", "armaz"),
    ("Em rota de entrega", "rota_sr"),
    ("Pedido com anomalia", "anom_sr"),
)
OTHER_QUEUE = "other"
CHASE_QUEUES = (COURIER_QUEUE,) + tuple(q for _, q in STATUS_QUEUES)
ALL_QUEUES = CHASE_QUEUES + (OTHER_QUEUE,)

# File name prefixes of the per-queue CSV exports, by queue.
QUEUE_FILE_PREFIXES = (
    ("com_ent", "cobranca_com_entregador"),
    ("recebido", "cobranca_recebido"),
    ("armaz", "cobranca_armazenado"),
    ("rota_sr", "cobranca_rota_sr"),
    ("anom_sr", "cobranca_anomalia_sr"),
)
DIGEST_FILE_PREFIX = "whatsapp_com_entregador"

# Headers of the per-point CSV export, in file order; the courier column is
# present only in the courier queue's files.
POINT_CSV_HEADERS = (
    ("courier", "Entregador"),
    ("waybill", "Waybill"),
    ("urgency", "Urgência"),
    ("days_at_point", "Dias no DSP"),
    ("days_overdue", "Dias atraso"),
    ("reason_label", "Motivo da ocorrência"),
    ("due_at", "Prazo"),
    ("dest_city", "Cidade"),
    ("dest_state", "UF"),
    ("status", "Status"),
)

# Headers of the full per-queue CSV export, one per worklist column in order:
# point, supervisor, status, courier, waybill, dest_city, dest_state, due_at,
# last_scan_at, last_scan, reason, days_overdue, days_at_point, band, urgency,
# reason_label, has_courier.
QUEUE_CSV_HEADERS = (
    "Ponto (IATA)", "Supervisor", "Status", "Entregador", "Waybill", "Cidade", "UF", "Prazo",
    "Ultimo rastreio", "Ultimo status", "Motivo (raw)", "Dias atraso", "Dias no DSP", "Faixa",
    "Urgência", "Motivo da ocorrência", "_tem_ent",
)

# Urgency labels by days past the deadline (d); thresholds are inclusive.
URGENCY_NO_DEADLINE = "⚠️ S/ prazo"
URGENCY_CRITICAL = "🔴 %dd — CRÍTICO"    # d >= 30
URGENCY_HIGH = "🟠 %dd — Alto"           # d >= 14
URGENCY_MEDIUM = "🟡 %dd — Médio"        # d >= 5
URGENCY_LOW = "🟢 %dd — Baixo"           # d >= 0
URGENCY_NOT_DUE = "⏳ dentro do prazo (%dd)"  # d < 0, shown as |d|
URGENCY_LIMITS = (30, 14, 5, 0)

# Point severity colours: all critical, more than half critical, otherwise.
SEVERITY_ALL = "🔴"
SEVERITY_MOST = "🟠"
SEVERITY_SOME = "🟡"
# Parcels at a point from which its detail is shown expanded.
EXPAND_FROM = 3
# Overdue days from which a parcel counts as critical in a point summary.
CRITICAL_OVERDUE_DAYS = 14

# Placeholders for missing values in labels and reports.
NO_REASON_LABEL = "—"
NO_SUPERVISOR = "—"
NO_SUPERVISOR_MATRIX = "(sem responsável)"
NO_SUPERVISOR_BOARD = "(sem resp.)"

# Courier chase message: line templates and footer.
DIGEST_POINT = "\n📍 *%s* — %d pedido(s) | Sup: %s"
DIGEST_COURIER = "\n  👤 *%s* — %d pedido(s) · max %s"
DIGEST_MAX_DAYS = "%dd no DSP"
DIGEST_MAX_UNDATED = "s/ data"
DIGEST_ALERT_HEADING = "    ⚠️ *Casos críticos:*"
DIGEST_ALERT_ROW = "    🚨 %s · %s · %s"
DIGEST_DIVIDER = "    " + "─" * 9
DIGEST_NORMAL_ROW = "    • %s · %s"
DIGEST_AGE = "%dd"
DIGEST_NO_AGE = "—"
DIGEST_RULE = "\n" + "─" * 35
DIGEST_REPLY_BY = "⏰ Aguardo posicionamento até *%s*."
DIGEST_DEFAULT_REPLY_BY = "18h de hoje"
DIGEST_CLOSING = "Confirme o recebimento e informe o status de cada pedido."

# Sizes of the ranked lists in the overview and the point board.
TOP_GROUPS = 15
TOP_REASONS = 10
OLDEST_PARCELS = 200

# Freshness states of the parcel table.
FRESH_EMPTY = "empty"
FRESH_TODAY = "today"
FRESH_STALE = "stale"
