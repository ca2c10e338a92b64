"""Date handling for text timestamps exported as ``yyyy-MM-dd HH:mm:ss``.

Every timestamp in an export is text, and placeholders such as ``--`` or
other layouts such as ``dd/MM/yyyy HH:mm`` occur.  Only the first ten
characters are read, strictly as ``yyyy-MM-dd``; anything else is no date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrDate = Column | _dt.date | str


def as_date_column(value: ColumnOrDate) -> Column:
    """A report date as a Column: a Column is kept, a date or ISO text is a literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def text_date(col: Column | str) -> Column:
    """The date in the first ten characters of a text timestamp, or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def days_since(col: Column | str, as_of: ColumnOrDate) -> Column:
    """Whole days from the text timestamp's date to ``as_of``; negative when later."""
    return F.datediff(as_date_column(as_of), text_date(col))


def text_seconds(col: Column | str) -> Column:
    """A complete text timestamp as seconds, read without a time zone; other layouts are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    strict = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c)
    return F.unix_seconds(F.try_to_timestamp(F.concat(strict, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))
