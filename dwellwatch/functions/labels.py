"""Column expressions that turn ages and reasons into report labels.

All of them are plain Catalyst expressions so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellwatch import rules

# Python's str.strip() white space: Unicode white space plus the four ASCII
# separator controls; Java's Unicode \s covers the rest.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dwell_band(days: Column | str, undated: str | None = None) -> Column:
    """Dwell band of a day count; ``undated`` (default NULL) when the count is NULL.

    Negative counts (inbound after the report date) fall in the first band.
    """
    d = _col(days)
    lo, mid, hi = rules.DWELL_BAND_LIMITS
    b1, b2, b3, b4 = rules.DWELL_BANDS
    return (F.when(d.isNull(), F.lit(undated).cast("string"))
            .when(d <= lo, b1).when(d <= mid, b2).when(d <= hi, b3).otherwise(b4))


def idle_band(days: Column | str) -> Column:
    """Idle band of the days since the last tracking event; NULL stays NULL."""
    d = _col(days)
    lo, mid, hi = rules.IDLE_BAND_LIMITS
    b1, b2, b3, b4 = rules.IDLE_BANDS
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d <= lo, b1).when(d <= mid, b2).when(d <= hi, b3).otherwise(b4))


def band_order(band: Column | str, bands=rules.DWELL_BANDS, unknown: int = 99) -> Column:
    """1-based business position of a band label; ``unknown`` for other labels."""
    pos = F.array_position(F.array(*[F.lit(b) for b in bands]), _col(band)).cast("int")
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(unknown))


def needs_attention(band: Column | str) -> Column:
    """True for the critical and presumed-lost bands, false otherwise (NULL too)."""
    return F.coalesce(_col(band).isin(*rules.ATTENTION_BANDS), F.lit(False))


def urgency_label(days_overdue: Column | str) -> Column:
    """Urgency label embedding the days past the deadline."""
    d = _col(days_overdue)
    crit, high, med, low = rules.URGENCY_LIMITS
    return (F.when(d.isNull(), F.lit(rules.URGENCY_NO_DEADLINE))
            .when(d >= crit, F.format_string(rules.URGENCY_CRITICAL, d))
            .when(d >= high, F.format_string(rules.URGENCY_HIGH, d))
            .when(d >= med, F.format_string(rules.URGENCY_MEDIUM, d))
            .when(d >= low, F.format_string(rules.URGENCY_LOW, d))
            .otherwise(F.format_string(rules.URGENCY_NOT_DUE, F.abs(d))))


def strip_text(col: Column | str) -> Column:
    """Text with leading and trailing Unicode white space removed."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def reason_label(reason: Column | str, stripped_alert_label: Column | str) -> Column:
    """Display label of a reason.

    ``stripped_alert_label`` is the alert label found for the stripped reason
    (NULL when it is not an alert reason); the caller looks it up with a join.
    """
    r = _col(reason)
    return (F.when(r.isNull() | (r == ""), F.lit(rules.NO_REASON_LABEL))
            .otherwise(F.coalesce(_col(stripped_alert_label), r)))


def has_courier(courier: Column | str) -> Column:
    """A parcel has a courier when the name is neither NULL nor empty; a space counts."""
    c = _col(courier)
    return c.isNotNull() & (c != "")


def severity(critical: Column | str, total: Column | str) -> Column:
    """Point colour: all parcels critical, more than half critical, or fewer."""
    c, t = _col(critical), _col(total)
    return (F.when(c == t, F.lit(rules.SEVERITY_ALL))
            .when(c * 2 > t, F.lit(rules.SEVERITY_MOST))
            .otherwise(F.lit(rules.SEVERITY_SOME)))


def percent(n: Column | str, total: Column | str) -> Column:
    """100 * n / total as a double, 0 when the total is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(n).cast("double") * 100.0, _col(total)), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long (0 when none)."""
    return F.count_if(cond).cast("long")
