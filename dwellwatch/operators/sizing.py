"""Size guards for broadcast joins.

A side is broadcast only after checking that it holds at most ``max_rows``
rows; a larger side is joined without the hint, so Spark falls back to a
shuffle join instead of shipping an oversized table to every executor.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def broadcast_if_small(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows per task.
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        log.warning("%s has more than %d rows; joining it without broadcast", what, max_rows)
        return df
    return F.broadcast(df)
