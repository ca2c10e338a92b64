"""The load job: from arriving uploads and the current state to the next state.

``plan_load`` builds every result of a load lazily from a table folder:
upload inventory, header bindings and problems, parsed and staged rows,
quarantine, the replay of the uploads in arrival order and the refreshed
history.  ``run_load`` writes the next state and all side outputs to a new
folder (never in place) and returns where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.operators import load as loadops
from dwellwatch.operators.views import to_payload
from dwellwatch.sources import exports
from dwellwatch.sources.tables import LINEAGE_COLUMNS, Tables

OUTPUTS = ("state", "history", "audit", "rejections", "quarantine", "purged")


def state_from_payload(state: DataFrame, payload_columns: list[str]) -> DataFrame:
    """State rows ``(waybill, payload, lineage)`` as the parcel table's named columns."""
    return state.select(*[F.col("payload")[i].alias(c) for i, c in enumerate(payload_columns)],
                        *LINEAGE_COLUMNS)


@dataclass
class LoadPlan:
    """Results of applying ``export_rows`` to ``initial`` (payload form).

    The per-upload tables (header bindings, upload list), the parsed rows and
    the staged rows are checkpointed to the shared checkpoint folder on first
    use: every output of the load reads them, and parsing reads the raw
    cells, by far the widest input.  They are sized by the arriving uploads,
    never by the parcel state.

    ``key`` names the columns that tell uploads apart.  ``periods`` has those
    columns and ``typed_period``, at most one row for each upload: a reference
    period that goes before the one in the file name.  ``fields`` are payload
    columns that reports over the replay need (see ``operators.load.replay``).
    """

    export_rows: DataFrame
    contract: DataFrame
    initial: DataFrame
    history: DataFrame
    payload_columns: list[str]
    materialize: bool = True
    periods: DataFrame | None = None
    key: Sequence[str] = exports.UPLOAD_KEY
    fields: Sequence[str] = ()

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` when several outputs will read it."""
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def bindings(self) -> DataFrame:
        return exports.header_bindings(self.export_rows, self.contract, self.key).checkpoint(eager=True)

    @cached_property
    def inventory(self) -> DataFrame:
        return exports.uploads(self.export_rows, self.key)

    @cached_property
    def uploads(self) -> DataFrame:
        """Inventory plus ``accepted`` (a header row binding every contract entry)."""
        flags = self.bindings.select(*self.key, "rejected")
        up = (self.inventory.select(*self.key, "load_order", "load_date", "data_rows")
              .join(flags, list(self.key), "left")
              .withColumn("accepted", F.coalesce(~F.col("rejected"), F.lit(False)))
              .drop("rejected"))
        return up.checkpoint(eager=True)

    @cached_property
    def _upload_stats(self):
        return self.uploads.agg(
            F.count(F.lit(1)).alias("uploads"),
            F.sum(F.when(F.col("accepted"), F.col("data_rows"))).alias("rows")).first()

    @cached_property
    def uploaded_rows(self) -> int:
        """Data rows of the accepted uploads: a bound on the uploaded waybills."""
        return int(self._upload_stats["rows"] or 0)

    @cached_property
    def small_uploads(self) -> bool:
        """Whether the per-upload tables may be broadcast (checked once)."""
        return self._upload_stats["uploads"] <= loadops.MAX_BROADCAST_UPLOADS

    def per_upload(self, df: DataFrame) -> DataFrame:
        """A per-upload table, broadcast when the number of uploads allows it."""
        return F.broadcast(df) if self.small_uploads else df

    @cached_property
    def problems(self) -> DataFrame:
        return exports.validate_headers(self.bindings, self.contract, self.key)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed data rows; the raw cells are kept only for rows without a waybill."""
        accepted = self.per_upload(self.bindings.where(~F.col("rejected")).select(
            *self.key, "cell_index"))
        rows = exports.parse_rows(self.export_rows, accepted, self.key)
        rows = rows.withColumn("cells", F.when(~exports.has_waybill(), F.col("cells")))
        return self._keep(rows)

    @cached_property
    def quarantine(self) -> DataFrame:
        return exports.quarantine(self.parsed, self.key)

    @cached_property
    def staged(self) -> DataFrame:
        """Staged rows with the load order of their upload."""
        orders = self.per_upload(self.uploads.select(*self.key, "load_order"))
        rows = exports.staged_batch(self.parsed, self.key).join(orders, list(self.key))
        if self.periods is not None:
            typed = self.per_upload(self.periods.select(*self.key, "typed_period"))
            rows = rows.join(typed, list(self.key), "left").withColumn(
                "period", F.coalesce("typed_period", "period")).drop("typed_period")
        return self._keep(rows)

    @cached_property
    def replay(self) -> loadops.Replay:
        return loadops.replay(self.initial, self.staged, self.uploads, self.payload_columns,
                              broadcast_uploads=self.small_uploads,
                              materialize=self.materialize,
                              staged_rows_bound=self.uploaded_rows, fields=self.fields)

    def keyed_rows(self) -> DataFrame:
        return (self.parsed.where(exports.has_waybill()).groupBy(*self.key)
                .agg(F.count(F.lit(1)).alias("total")))

    def audit(self) -> DataFrame:
        return self.replay.audit(self.keyed_rows())

    def refreshed_history(self) -> DataFrame:
        return self.replay.refreshed_history(self.history)


def plan_load(tables: Tables, initial_state: DataFrame | None = None,
              history: DataFrame | None = None, export_rows: DataFrame | None = None,
              materialize: bool = True, periods: DataFrame | None = None,
              key: Sequence[str] = exports.UPLOAD_KEY, fields: Sequence[str] = ()) -> LoadPlan:
    """Plan a load of a folder's ``export_rows`` onto its parcel state.

    ``initial_state`` (parcel-table layout), ``history`` and ``export_rows``
    override the folder's own tables, e.g. for one micro-batch of a stream.
    ``materialize`` checkpoints the parsed rows and the replay lifecycle,
    which pays off when several outputs are produced from one plan.
    ``periods``, ``key`` and ``fields``: see ``LoadPlan``.
    """
    cols = tables.payload_columns()
    parcels = initial_state if initial_state is not None else tables.parcels
    return LoadPlan(
        export_rows=export_rows if export_rows is not None else tables.export_rows,
        contract=tables.column_contract,
        initial=to_payload(parcels, cols),
        history=history if history is not None else tables.history,
        payload_columns=cols, materialize=materialize, periods=periods, key=key, fields=fields)


def write_load(plan: LoadPlan, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the next state and the side outputs of a load below ``out_dir``.

    The state keeps the parcel table's layout.  Each task's file is sorted by
    snapshot date and point, so a report reading the latest snapshot skips
    the row groups of older dates through the Parquet statistics, without a
    directory per date (which would make one small file per task and date).
    """
    paths = {name: f"{out_dir}/{name}" for name in OUTPUTS}
    state = state_from_payload(plan.replay.final_state(), plan.payload_columns)
    state.sortWithinPartitions("snapshot_date", "point").write.mode(mode).parquet(paths["state"])
    plan.refreshed_history().write.mode(mode).parquet(paths["history"])
    plan.audit().write.mode(mode).parquet(paths["audit"])
    plan.problems.write.mode(mode).parquet(paths["rejections"])
    plan.quarantine.write.mode(mode).parquet(paths["quarantine"])
    plan.replay.purged().write.mode(mode).parquet(paths["purged"])
    return paths
