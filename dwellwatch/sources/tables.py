"""Reading the backlog tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
The parcel state can be pointed elsewhere (for example at a state version
written by a load) without moving the other tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARCELS = "parcels"
EXPORT_ROWS = "export_rows"
SUPERVISORS = "point_supervisors"
HISTORY = "backlog_history"
INCIDENT_RULES = "incident_rules"
COLUMN_CONTRACT = "column_contract"
WORKBOOK_FILES = "workbook_files"

LINEAGE_COLUMNS = ("source_file", "period", "row_num", "imported_at", "snapshot_date")


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """Lazily read tables of one table folder.

    ``locations`` overrides the path of individual tables, e.g. to read a
    parcel state written by a load instead of the folder's own; ``frames``
    supplies tables read from any other source (a JDBC query, a lakehouse
    table) as DataFrames with the same columns.  ``report_date`` is the day
    that reports age parcels to; without one it is the newest load date.
    """

    spark: SparkSession
    folder: str
    locations: dict[str, str] = field(default_factory=dict)
    frames: dict[str, DataFrame] = field(default_factory=dict)
    report_date: dt.date | str | None = None

    def path(self, name: str) -> str:
        return self.locations.get(name) or table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.parquet(self.path(name))

    @property
    def parcels(self) -> DataFrame:
        return self.read(PARCELS)

    @property
    def export_rows(self) -> DataFrame:
        return self.read(EXPORT_ROWS)

    @property
    def supervisors(self) -> DataFrame:
        return self.read(SUPERVISORS)

    @property
    def history(self) -> DataFrame:
        return self.read(HISTORY)

    @property
    def incident_rules(self) -> DataFrame:
        return self.read(INCIDENT_RULES)

    @property
    def column_contract(self) -> DataFrame:
        return self.read(COLUMN_CONTRACT)

    def payload_columns(self) -> list[str]:
        """Payload column names in contract order (read once per ``Tables``)."""
        return list(self._payload_columns)

    @cached_property
    def _payload_columns(self) -> tuple[str, ...]:
        return tuple(payload_columns(self.column_contract))

    @cached_property
    def latest(self) -> dt.date | None:
        """The parcel table's most recent snapshot date (one small aggregate job).

        Reports use it as a literal, so it is computed once per job instead of
        once per expression, and Parquet statistics can skip older row groups.
        """
        return self.parcels.agg(F.max("snapshot_date")).first()[0]

    @property
    def as_of(self) -> dt.date | str | None:
        """The day that reports age parcels to."""
        return self.latest if self.report_date is None else self.report_date


def payload_columns(contract: DataFrame) -> list[str]:
    """Payload column names in contract position order.

    The contract is the schema of the exports; it is read to the driver only
    to build projections, never joined row by row.
    """
    rows = contract.select("position", "column_name").orderBy("position").collect()
    return [r["column_name"] for r in rows]
