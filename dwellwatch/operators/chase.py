"""Per-point chase detail, the courier chase message and the export line sets.

Orderings inside a point, a queue file or the whole message can involve a
large share of all parcels (one point may hold a third of them), so
positions come from ``ordered_positions``, which never gives a whole group
to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import ColumnOrDate, as_date_column
from dwellwatch.functions.labels import strip_text
from dwellwatch.operators.ranking import ordered_positions
from dwellwatch.operators.sizing import broadcast_if_small
from dwellwatch.operators.worklist import WORKLIST_COLUMNS, chase_queues

DETAIL_COLUMNS = ("queue", "point", "pos", "courier", "waybill", "urgency", "days_at_point",
                  "days_overdue", "reason_label", "due_at", "dest_city", "dest_state", "status")

def _dwell_order() -> list[Column]:
    """Longest dwell first, undated last, ties by waybill."""
    return [F.desc_nulls_last("days_at_point"), F.asc("waybill")]


# Largest number of (queue, point) pairs whose first positions are broadcast.
MAX_BROADCAST_POINTS = 2_000_000


def numbered_chase_rows(queued: DataFrame) -> DataFrame:
    """Chase-queue rows numbered once in queue order: by point, longest dwell
    first (undated last), then waybill.

    ``queue_pos`` is the position in the queue (the line of the queue file)
    and ``pos`` the position within the queue and point (the point detail):
    the queue position minus the point's first queue position, taken from a
    small per-point table.  One skew-safe numbering serves both orders.
    """
    rows = chase_queues(queued)
    order = [F.asc_nulls_first("point")] + _dwell_order()
    numbered = ordered_positions(rows, ["queue"], order, name="queue_pos")
    firsts = numbered.groupBy("queue", "point").agg(F.min("queue_pos").alias("_first"))
    firsts = broadcast_if_small(firsts.withColumnsRenamed({"queue": "_q", "point": "_p"}),
                                MAX_BROADCAST_POINTS, "first positions of points")
    joined = numbered.join(firsts, (numbered["queue"] == firsts["_q"])
                           & numbered["point"].eqNullSafe(firsts["_p"]))
    return (joined.withColumn("pos", (F.col("queue_pos") - F.col("_first") + 1).cast("int"))
            .drop("_q", "_p", "_first"))


def point_detail(queued: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Parcels to chase per queue and point, longest dwell first (undated last).

    The courier is shown only in the courier queue.  ``numbered`` reuses the
    rows of ``numbered_chase_rows`` when the caller already has them.
    """
    if numbered is None:
        needed = {"queue", "point", "courier", "waybill", "days_at_point", *DETAIL_COLUMNS} - {"pos"}
        numbered = numbered_chase_rows(queued.select(*sorted(needed)))
    rows = numbered
    return rows.select(
        "queue", "point", "pos",
        F.when(F.col("queue") == rules.COURIER_QUEUE, F.col("courier")).alias("courier"),
        *[c for c in DETAIL_COLUMNS if c not in ("queue", "point", "pos", "courier")])


def _as_of_stamp(as_of: ColumnOrDate) -> Column:
    return F.date_format(as_date_column(as_of), "yyyyMMdd")


def file_name_part(text: Column) -> Column:
    """``text`` for use inside a file name: a slash would end the name there."""
    return F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))


def point_csv_rows(detail: DataFrame, as_of: ColumnOrDate) -> DataFrame:
    """``point_detail`` rows with the name of the per-point CSV file they go to."""
    name = F.concat_ws("_", F.col("queue"), file_name_part(F.col("point")), _as_of_stamp(as_of))
    return detail.withColumn("file", F.concat(name, F.lit(".csv")))


def queue_csv_rows(queued: DataFrame, as_of: ColumnOrDate,
                   numbered: DataFrame | None = None) -> DataFrame:
    """Chase-queue rows with their queue file name and 1-based line position.

    Files are ordered by point, dwell descending (undated last), waybill.
    """
    rows = numbered_chase_rows(queued) if numbered is None else numbered
    prefix = F.lit(None).cast("string")
    for queue, name in reversed(rules.QUEUE_FILE_PREFIXES):
        prefix = F.when(F.col("queue") == queue, F.lit(name)).otherwise(prefix)
    file = F.concat(prefix, F.lit("_"), _as_of_stamp(as_of), F.lit(".csv"))
    return rows.select(file.alias("file"), F.col("queue_pos").alias("pos"), *WORKLIST_COLUMNS)


def courier_queue_file(as_of: ColumnOrDate) -> Column:
    """Name of the courier queue's CSV, which is written even when empty."""
    return F.concat(F.lit(dict(rules.QUEUE_FILE_PREFIXES)[rules.COURIER_QUEUE] + "_"),
                    _as_of_stamp(as_of), F.lit(".csv"))


def digest_file(as_of: ColumnOrDate) -> Column:
    """Name of the courier chase message file."""
    return F.concat(F.lit(rules.DIGEST_FILE_PREFIX + "_"), _as_of_stamp(as_of), F.lit(".txt"))


def message_file(as_of: ColumnOrDate) -> Column:
    """Name of the text file of one of several chase messages."""
    return F.concat(F.concat_ws("_", F.lit(rules.DIGEST_FILE_PREFIX), file_name_part(F.col("message")),
                                _as_of_stamp(as_of)), F.lit(".txt"))


_KEY = ("k_block", "k_point", "k_level", "k_courier", "k_section", "k_days", "k_waybill")


def _line(line: Column, block=0, point=None, level=0, courier=None, section=0,
          days=None, waybill=None) -> list[Column]:
    def lit_or(v, t):
        return v if isinstance(v, Column) else F.lit(v).cast(t)
    return [lit_or(block, "int").alias("k_block"), lit_or(point, "string").alias("k_point"),
            lit_or(level, "int").alias("k_level"), lit_or(courier, "string").alias("k_courier"),
            lit_or(section, "int").alias("k_section"), lit_or(days, "int").alias("k_days"),
            lit_or(waybill, "string").alias("k_waybill"), line.alias("line")]


def _message_lines(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines of the chase messages without footer, one message per value of ``by``.

    Points ascend and couriers ascend within a point; each courier lists its
    alert parcels first (with their alert label), a divider when it has both
    kinds, then the others, each by dwell descending with undated last.
    """
    # The supervisor is a function of the point: grouping by it keeps the
    # aggregate hash-based.
    per_courier = rows.groupBy(*by, "point", "courier", F.col("supervisor").alias("sup")).agg(
        F.count(F.lit(1)).alias("n"), F.max("days_at_point").alias("m"),
        F.count_if(F.col("is_alert")).alias("n_alert"),
        F.count_if(~F.col("is_alert")).alias("n_other"))
    per_point = per_courier.groupBy(*by, "point", "sup").agg(F.sum("n").alias("n"))

    age = F.when(F.col("days_at_point").isNull(), F.lit(rules.DIGEST_NO_AGE)).otherwise(
        F.format_string(rules.DIGEST_AGE, F.col("days_at_point")))
    max_text = F.when(F.col("m").isNull(), F.lit(rules.DIGEST_MAX_UNDATED)).otherwise(
        F.format_string(rules.DIGEST_MAX_DAYS, F.col("m")))
    p, c = F.col("point"), F.col("courier")

    point_lines = per_point.select(*by, *_line(
        F.format_string(rules.DIGEST_POINT, p, F.col("n"),
                        F.coalesce(F.col("sup"), F.lit(rules.NO_SUPERVISOR))), point=p))
    courier_lines = per_courier.select(*by, *_line(
        F.format_string(rules.DIGEST_COURIER, c, F.col("n"), max_text), point=p, level=1,
        courier=c))
    headings = per_courier.where(F.col("n_alert") > 0).select(*by, *_line(
        F.lit(rules.DIGEST_ALERT_HEADING), point=p, level=1, courier=c, section=1))
    alerts = rows.where(F.col("is_alert")).select(*by, *_line(
        F.format_string(rules.DIGEST_ALERT_ROW, F.col("waybill"), age, F.col("alert_label")),
        point=p, level=1, courier=c, section=2, days=F.col("days_at_point"),
        waybill=F.col("waybill")))
    dividers = per_courier.where((F.col("n_alert") > 0) & (F.col("n_other") > 0)).select(*by, *_line(
        F.lit(rules.DIGEST_DIVIDER), point=p, level=1, courier=c, section=3))
    others = rows.where(~F.col("is_alert")).select(*by, *_line(
        F.format_string(rules.DIGEST_NORMAL_ROW, F.col("waybill"), age),
        point=p, level=1, courier=c, section=4, days=F.col("days_at_point"),
        waybill=F.col("waybill")))
    return (point_lines.unionByName(courier_lines).unionByName(headings).unionByName(alerts)
            .unionByName(dividers).unionByName(others))


def _footer_lines(messages: DataFrame, reply_by: Column, by: Sequence[str] = ()) -> DataFrame:
    """The three closing lines of every message; a blank ``reply_by`` gives the usual hour."""
    given = F.coalesce(strip_text(reply_by), F.lit(""))
    reply = F.when(given == "", rules.DIGEST_DEFAULT_REPLY_BY).otherwise(given)
    texts = [F.lit(rules.DIGEST_RULE), F.format_string(rules.DIGEST_REPLY_BY, reply), F.lit(rules.DIGEST_CLOSING)]
    return messages.select(*by, F.inline(F.array(*[
        F.struct(*_line(t, block=1, level=i)) for i, t in enumerate(texts)])))


_LINE_ORDER = (F.asc, F.asc, F.asc, F.asc_nulls_first, F.asc, F.desc_nulls_last, F.asc_nulls_first)
_MESSAGE_COLUMNS = ("point", "courier", "waybill", "days_at_point", "is_alert", "alert_label", "supervisor")


def courier_digest(queued: DataFrame, reply_by: str | None = None) -> DataFrame:
    """The chase message for the courier queue as ``(line_no, line)`` rows.

    A three-line footer closes the message; an empty queue gives the footer
    alone.  Lines are built as rows with a composite sort key and numbered
    with ``ordered_positions``.
    """
    # The courier rows feed four line kinds; they are narrow, so they are
    # checkpointed once instead of recomputing the worklist for each.
    rows = queued.where(F.col("queue") == rules.COURIER_QUEUE).select(*_MESSAGE_COLUMNS).checkpoint(eager=True)
    # A global aggregate always yields exactly one row, even over an empty queue.
    footer = _footer_lines(rows.agg(F.count(F.lit(1)).alias("_n")), F.lit(reply_by or ""))
    lines = _message_lines(rows).unionByName(footer)
    order = [direction(k) for direction, k in zip(_LINE_ORDER, _KEY)]
    return ordered_positions(lines, [], order, name="line_no").select("line_no", "line")


def chase_messages(queued: DataFrame, settings: DataFrame) -> DataFrame:
    """Several chase messages in one pass, as ``(message, line_no, line)`` rows.

    ``settings`` has one row per message: its name ``message``, the
    ``supervisors`` whose parcels it covers, ``bands`` (empty: all),
    ``overdue_at_least`` days, ``anomalies_only`` and the ``reply_by`` text.
    A message without any parcel left is not sent; one whose parcels are all
    without courier is the footer alone.
    """
    asked = settings.withColumn("_sup", F.explode(F.array_distinct("supervisors"))).drop("supervisors")
    rows = queued.join(asked, F.col("supervisor") == F.col("_sup")).where(
        ((F.coalesce(F.size("bands"), F.lit(0)) <= 0) | F.array_contains("bands", F.col("band")))
        & ((F.col("overdue_at_least") <= 0)
           | (F.coalesce(F.col("days_overdue"), F.lit(0)) >= F.col("overdue_at_least")))
        & (~F.col("anomalies_only") | F.coalesce(F.col("status").ilike("%anomalia%"), F.lit(False))))
    rows = rows.select("message", "reply_by", "queue", *_MESSAGE_COLUMNS).checkpoint(eager=True)
    footers = _footer_lines(rows.select("message", "reply_by").distinct(), F.col("reply_by"), ["message"])
    lines = _message_lines(rows.where(F.col("queue") == rules.COURIER_QUEUE), ["message"]).unionByName(footers)
    order = [direction(k) for direction, k in zip(_LINE_ORDER, _KEY)]
    return ordered_positions(lines, ["message"], order, name="line_no").select("message", "line_no", "line")
