"""Applying export uploads to the parcel state, in arrival order, in one pass.

Loading an upload is an upsert by waybill (the whole row is replaced, NULLs
included, and moves to the load date) followed by a *same-day purge*: rows
dated the load date that came from another file are deleted.  Applying the
uploads one after the other would be a loop over uploads, each rewriting the
whole state.  Instead the sequence is evaluated in closed form:

* every version of a waybill's row is a *write*: the initial state row
  (order 0) or the waybill's staged row in upload ``k`` (order k);
* a write ends when the next write of the same waybill happens, or when an
  accepted upload later the same day, before that next write, comes from a
  different file (the purge that deletes it);
* the final state is the set of last writes not deleted; the purge log,
  the per-upload counters and the state after every upload follow from the
  same writes.

All of this is one shuffle by waybill of the uploaded rows and of the state
rows they replace (a window ordered by upload order) plus expressions; the
rest of the state is not shuffled.  Which upload would purge a row is one number
per upload (per day for rows of the initial state), so a row never looks through
a list of uploads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.labels import dwell_band
from dwellwatch.functions.dates import days_since
from dwellwatch.operators.history import HISTORY_COLUMNS, upsert_history
from dwellwatch.sources.tables import LINEAGE_COLUMNS

STATE_COLUMNS = ("waybill", "payload", *LINEAGE_COLUMNS)
# Largest number of uploads whose per-upload tables are broadcast.
MAX_BROADCAST_UPLOADS = 200_000
# Largest number of uploaded rows whose waybills are broadcast to split the
# state into rows that are uploaded again and rows that are not.
MAX_BROADCAST_KEYS = 5_000_000


@dataclass
class Replay:
    """The writes of a load with their lifetimes, and the uploads applied.

    ``last`` is the last write of every waybill, with the upload that purges it.
    """

    writes: DataFrame
    last: DataFrame
    uploads: DataFrame
    broadcast_uploads: bool = True
    materialize: bool = True

    @cached_property
    def lifecycle(self) -> DataFrame:
        """The writes without payload (a few narrow columns per write).  With
        ``materialize`` it is checkpointed once, since the purge log, the
        counters and the rollups all read it."""
        slim = self.writes.drop("payload", "_prev_payload", "period", "row_num", "imported_at")
        return slim.checkpoint(eager=True) if self.materialize else slim

    def upserted(self) -> DataFrame:
        """State after all upserts, before any purge: the last write of every waybill."""
        return self.last.select(*STATE_COLUMNS)

    def final_state(self) -> DataFrame:
        """State after every upload: last writes that no purge deleted."""
        return self.last.where(F.col("_purger").isNull()).select(*STATE_COLUMNS)

    def purged(self) -> DataFrame:
        """One row per deletion by a same-day purge, with the deleting upload."""
        return self.lifecycle.where(F.col("_deleter").isNotNull()).select(
            "waybill", "snapshot_date", "source_file",
            F.col("_deleter.file_name").alias("removed_by"),
            F.col("_deleter.received_at").alias("removed_at"))

    def changes(self, payload_columns: Sequence[str]) -> DataFrame:
        """What each upload did to each parcel: inserts, updates and deletes.

        ``changed`` names the payload columns that an update altered.  Rows
        written again with the same values are no change.  A parcel that a
        purge removed and a later upload brings back is an insert.
        """
        names = F.array(*[F.lit(c) for c in payload_columns])
        absent = F.col("_prev").isNull() | F.col("_prev_deleted")
        differing = F.filter("_names", lambda _, i: ~F.get("payload", i).eqNullSafe(F.get("_prev_payload", i)))
        none = F.array().cast("array<string>")
        written = (self.writes.where(F.col("_ord") > 0).withColumn("_names", names)
                   .select(F.col("source_file").alias("file_name"), F.col("imported_at").alias("received_at"),
                           "waybill", F.when(absent, "insert").otherwise("update").alias("change"),
                           F.when(absent, none).otherwise(differing).alias("changed"), "payload")
                   .where((F.col("change") == "insert") | (F.size("changed") > 0)))
        deleted = self.purged().select(
            F.col("removed_by").alias("file_name"), F.col("removed_at").alias("received_at"), "waybill",
            F.lit("delete").alias("change"), none.alias("changed"),
            F.lit(None).cast("array<string>").alias("payload"))
        return written.unionByName(deleted)

    def audit(self, keyed_rows: DataFrame) -> DataFrame:
        """Per upload: accepted flag and total / new / updated / removed counters.

        ``keyed_rows`` counts the data rows with a waybill per upload
        (``total`` and the columns that tell uploads apart), in-file repeats included.
        """
        key = [c for c in keyed_rows.columns if c != "total"]
        staged = self.lifecycle.where(F.col("_ord") > 0)
        new = staged.groupBy(F.col("_ord").alias("load_order")).agg(
            F.count_if(F.col("_prev").isNull() | F.col("_prev_deleted")).cast("long").alias("new"))
        removed = (self.lifecycle.where(F.col("_deleter").isNotNull())
                   .groupBy(F.col("_deleter.ord").alias("load_order"))
                   .agg(F.count(F.lit(1)).alias("removed")))
        up = self.uploads
        out = (up.join(keyed_rows, key, "left")
               .join(new, "load_order", "left").join(removed, "load_order", "left"))
        acc = F.col("accepted")
        total = F.coalesce(F.col("total"), F.lit(0))
        newc = F.coalesce(F.col("new"), F.lit(0))
        return out.select(
            *key, "load_date", "accepted",
            F.when(acc, total).cast("long").alias("total"),
            F.when(acc, newc).cast("long").alias("new"),
            F.when(acc, total - newc).cast("long").alias("updated"),
            F.when(acc, F.coalesce(F.col("removed"), F.lit(0))).cast("long").alias("removed"))

    def latest_by_order(self) -> DataFrame:
        """``(load_order, snapshot_date)``: latest date in the state after each upload, from 0 (before all) on.

        A running sum per date tells between which uploads the state has rows
        of it.  There are few dates, so this table grows in line with uploads.
        """
        by_date = Window.partitionBy("snapshot_date").orderBy("at")
        last = self.uploads.agg(F.coalesce(F.max("load_order"), F.lit(0))).scalar()
        alive = (steps(self.lifecycle.select("snapshot_date", "_ord", "_end"))
                 .groupBy("snapshot_date", "at").agg(F.sum("sign").alias("n")).withColumn("last", last)
                 .select("snapshot_date", "at", F.sum("n").over(by_date).alias("alive"),
                         (F.coalesce(F.lead("at").over(by_date) - 1, "last")).alias("until")).where("alive > 0"))
        orders = alive.select("snapshot_date", F.explode(F.sequence("at", "until")).alias("load_order"))
        return orders.groupBy("load_order").agg(F.max("snapshot_date").alias("snapshot_date"))

    def latest_dates(self) -> DataFrame:
        """``(load_order, load_date, snapshot_date)``: latest date in the state after each accepted upload."""
        return self.latest_by_order().join(self.uploads.where(F.col("accepted")).select("load_order", "load_date"), "load_order")

    def rollups(self, states: Sequence[str] = rules.REGION_STATES) -> DataFrame:
        """The regional daily rollup of the state after each accepted upload.

        The state after an upload reports its latest snapshot date, as of the
        upload's load date.  A row version is added where it starts and taken
        off where it ends; running sums over the upload order then give the
        figures after every upload.
        """
        asked = self.latest_dates().checkpoint(eager=True)
        days = asked.select("snapshot_date", "load_date").distinct()
        if self.broadcast_uploads:
            days = F.broadcast(days)
        rows = self.lifecycle.where(F.col("_point_state").isin(*states)).join(days, "snapshot_date")
        inbound = F.col("_inbound_at")
        aged = rows.select(
            "snapshot_date", "load_date", "_ord", "_end",
            F.when(inbound.startswith("--"), F.lit(None).cast("int"))
             .otherwise(days_since(inbound, F.col("load_date"))).alias("days_at_point"),
            days_since("_last_scan_at", F.col("load_date")).alias("days_idle"))
        band = dwell_band("days_at_point")
        figures = {"total": F.lit(1), **{c: (band == b).cast("int") for c, b in zip(rules.BAND_COLUMNS, rules.DWELL_BANDS)}}
        for c in ("days_at_point", "days_idle"):
            figures |= {f"sum_{c}": F.col(c), f"n_{c}": F.col(c).isNotNull().cast("int")}
        day = ("snapshot_date", "load_date")
        changes = steps(aged.withColumns(figures)).groupBy(*day, "at").agg(
            *[F.coalesce(F.sum(F.col("sign") * F.col(c)), F.lit(0)).alias(c) for c in figures])
        points = changes.withColumn("asked", F.lit(False)).unionByName(asked.select(
            *day, F.col("load_order").alias("at"), *[F.lit(0).cast("long").alias(c) for c in figures],
            F.lit(True).alias("asked")))
        # Rows of one upload count together, the question included.
        so_far = Window.partitionBy(*day).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        found = points.select(*day, "at", "asked", *[F.sum(c).over(so_far).alias(c) for c in figures]).where(
            "asked and total > 0")
        means = {f"avg_{c}": F.try_divide(f"sum_{c}", f"n_{c}") for c in ("days_at_point", "days_idle")}
        return found.withColumns(means).select(F.col("at").alias("load_order"), *HISTORY_COLUMNS)

    def refreshed_history(self, history: DataFrame) -> DataFrame:
        """History after all uploads: each rollup replaces its date's row, the
        latest upload of a date winning."""
        r = self.rollups()
        last = r.groupBy("snapshot_date").agg(F.max_by(F.struct(*HISTORY_COLUMNS[1:]),
                                                       F.col("load_order")).alias("_h"))
        return upsert_history(history, last.select("snapshot_date", "_h.*"))


def steps(writes: DataFrame) -> DataFrame:
    """Every write twice: with ``sign`` 1 ``at`` the upload where it starts, and -1 where it ends."""
    steps = F.array(F.struct(F.col("_ord").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("_end").alias("at"), F.lit(-1).alias("sign")))
    return writes.select("*", F.inline(steps)).where("at is not null")


def _purgers(uploads: DataFrame) -> DataFrame:
    """Per accepted upload, as ``(load_order, load_date, upload, purger)``: the next one that day from another file."""
    day = Window.partitionBy("load_date").orderBy("load_order")
    upload = F.struct(F.col("load_order").alias("ord"), "file_name", "received_at")
    own = uploads.where(F.col("accepted")).select("load_order", "load_date", "file_name", upload.alias("upload"))
    change = F.when(F.col("file_name") != F.lead("file_name").over(day), F.lead("upload").over(day))
    ahead = day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return own.withColumn("_change", change).select(
        "load_order", "load_date", "upload", F.first("_change", ignorenulls=True).over(ahead).alias("purger"))


def _first_purgers(purgers: DataFrame) -> Column:
    """Map load date -> its first upload and that upload's purger, as a scalar subquery (one entry per day)."""
    days = purgers.groupBy("load_date").agg(F.min_by(F.struct("upload", "purger"), "load_order").alias("first"))
    return days.agg(F.map_from_entries(F.collect_list(F.struct("load_date", "first")))).scalar()


# Payload fields the history rollup reads, kept as columns so that plans
# needing only them do not carry the whole payload through the shuffle.
_ROLLUP_FIELDS = ("point_state", "inbound_at", "last_scan_at")


def replay(initial: DataFrame, staged: DataFrame, uploads: DataFrame,
           payload_columns: Sequence[str], broadcast_uploads: bool = True,
           materialize: bool = True, staged_rows_bound: int | None = None,
           fields: Sequence[str] = ()) -> Replay:
    """Evaluate applying ``staged`` rows to ``initial`` upload by upload.

    ``initial`` and ``staged`` have the state columns (``waybill, payload,
    lineage``); ``staged`` also has ``load_order``.  ``uploads`` has one row
    per upload: ``file_name, received_at, load_order, load_date, accepted``;
    ``broadcast_uploads`` says whether per-upload tables may be broadcast;
    ``materialize`` checkpoints the slim lifecycle shared by several outputs,
    which also holds the payload columns ``fields``, each as ``_<name>``.

    Only state rows whose waybill is uploaded again need the window over
    waybill versions; every other state row keeps its single version, which
    can only end by a same-day purge, a per-row test.  The state is split by
    a semi/anti join against the uploaded waybills, broadcast when
    ``staged_rows_bound`` (an upper bound of their number) is small enough,
    so the untouched bulk of the state is never shuffled.  The next state needs
    no other rows of it: a waybill uploaded again has its last write in an upload.
    """
    idx = {c: i for i, c in enumerate(payload_columns)}
    # Taken from the payload before any join, so that the scan reads no other column for them.
    taken = {f"_{f}": F.col("payload")[idx[f]] for f in (*_ROLLUP_FIELDS, *fields)}
    initial, staged, fields = initial.withColumns(taken), staged.withColumns(taken), list(taken)
    keys = staged.select(F.col("waybill").alias("_key")).distinct()
    if materialize:
        # Several joins use them, and next to a computed side Spark would read the state once more for a filter.
        keys = keys.checkpoint(eager=True)
    if staged_rows_bound is not None and staged_rows_bound <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    touched = initial.join(keys, initial["waybill"] == keys["_key"], "left_semi")
    untouched = initial.join(keys, initial["waybill"] == keys["_key"], "left_anti")

    # The upload that would purge a row, unless the row is written again before.
    purgers = _purgers(uploads)
    per_upload = purgers.select("load_order", F.col("purger").alias("_purger"))
    if broadcast_uploads:
        per_upload = F.broadcast(per_upload)
    first = F.try_element_at(_first_purgers(purgers), F.col("snapshot_date"))
    touched, untouched = (rows.withColumn("_first", first).withColumn("_purger", F.when(
        F.col("_first.upload.file_name") != F.col("source_file"), F.col("_first.upload")).otherwise(
        F.col("_first.purger"))) for rows in (touched, untouched))
    uploaded = staged.join(per_upload, "load_order").select(
        *STATE_COLUMNS, *fields, "_purger", F.col("load_order").alias("_ord"))
    moving = touched.select(*STATE_COLUMNS, *fields, "_purger", F.lit(0).alias("_ord")).unionByName(uploaded)
    w = Window.partitionBy("waybill").orderBy("_ord")
    last = uploaded.withColumn("_next", F.lead("_ord").over(w)).where("_next is null").select(
        *STATE_COLUMNS, "_purger").unionByName(untouched.select(*STATE_COLUMNS, "_purger"))
    moving = moving.withColumns({
        "_next": F.lead("_ord").over(w),
        "_prev": F.lag("_ord").over(w),
        "_prev_purged": F.lag("_purger.ord").over(w),
        "_prev_payload": F.lag("payload").over(w),
    })
    resting = untouched.select(
        *STATE_COLUMNS, *fields, "_purger", F.lit(0).alias("_ord"),
        F.lit(None).cast("int").alias("_next"), F.lit(None).cast("int").alias("_prev"),
        F.lit(None).cast("int").alias("_prev_purged"),
        F.lit(None).cast("array<string>").alias("_prev_payload"))
    writes = moving.unionByName(resting)

    purged = F.col("_next").isNull() | (F.col("_purger.ord") < F.col("_next"))
    writes = writes.withColumns({
        "_deleter": F.when(purged, F.col("_purger")),
        "_prev_deleted": F.coalesce(F.col("_prev_purged") < F.col("_ord"), F.lit(False))})
    writes = writes.withColumn("_end", F.least("_next", "_deleter.ord")).drop("_purger", "_prev_purged")
    return Replay(writes, last, uploads, broadcast_uploads, materialize)
