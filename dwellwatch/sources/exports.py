"""Reading spreadsheet exports: uploads, header binding, validation and parsing.

``export_rows`` holds the raw rows of arriving uploads: ``(file_name,
received_at, row_num, cells)``, where row 0 is the header row and rows 1..
are data rows.  An upload is identified by ``(file_name, received_at)``:
the same name can be uploaded more than once.

Headers bind to the column contract by exact text.  When a text appears n
times in the contract, its k-th contract entry binds to the k-th cell with
that text in the header row.  The binding of an upload is computed once from
its header row as an array of 87 cell positions (NULL where unbound), and
every data row of the upload is parsed with it; there is one binding row
per upload, so the binding side of that join is small and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.labels import strip_text
from dwellwatch.operators.sizing import broadcast_if_small

UPLOAD_KEY = ("file_name", "received_at")
# Largest number of uploads whose header bindings are broadcast to the parse.
MAX_BROADCAST_UPLOADS = 200_000

# Period in a file name: an ISO date, else a 'd_m_A_d_m' range.
_ISO_DATE = r"(?U)\d{4}-\d{2}-\d{2}"
_DAY_RANGE = r"(?iU)\d{1,2}_\d{1,2}_A_\d{1,2}_\d{1,2}"


def period_from_filename(name: Column | str) -> Column:
    """The period named in an upload's file name.

    The first ISO date; else the first 'd_m_A_d_m' range ('A' in any case);
    else the name without its last extension.
    """
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.regexp_substr(n, F.lit(_ISO_DATE)),
                      F.regexp_substr(n, F.lit(_DAY_RANGE)),
                      F.regexp_replace(n, r"\.[^.]*$", ""))


def uploads(export_rows: DataFrame, key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """One row per upload in load order with its sizes.

    ``load_order`` ranks uploads by arrival time, then file name, then the rest
    of ``key``; the ranking runs over the per-upload aggregate (one row per upload).
    """
    inv = export_rows.groupBy(*key).agg(
        F.max(F.when(F.col("row_num") == 0, F.size("cells"))).alias("header_cells"),
        F.count_if(F.col("row_num") >= 1).cast("long").alias("data_rows"),
        F.coalesce(F.max(F.when(F.col("row_num") >= 1, F.size("cells"))), F.lit(0))
         .alias("max_width"))
    order = Window.orderBy("received_at", "file_name", *[c for c in key if c not in UPLOAD_KEY])
    return inv.select(
        *key, F.row_number().over(order).alias("load_order"),
        F.to_date("received_at").alias("load_date"), "header_cells", "data_rows", "max_width")


def contract_entries(contract: DataFrame) -> Column:
    """The contract as one array of ``(position, header, column_name, occurrence)``,
    sorted by position, as a scalar subquery (the contract has a few dozen rows)."""
    occ = Window.partitionBy("header").orderBy("position")
    entries = contract.select("position", "header", "column_name",
                              F.row_number().over(occ).alias("occurrence"))
    return entries.agg(F.array_sort(F.collect_list(F.struct(
        "position", "header", "column_name", "occurrence"))).alias("e")).scalar()


def header_bindings(export_rows: DataFrame, contract: DataFrame,
                    key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """Per upload: ``cell_index`` (0-based cell of each contract entry, NULL when
    unbound), the contract ``entries`` and whether the upload is ``rejected``.

    ``key`` names the columns that tell uploads apart."""
    spec = contract_entries(contract)
    cells = F.col("cells")
    positions = F.when(F.size(cells) > 0, F.sequence(F.lit(0), F.size(cells) - 1)).otherwise(
        F.array().cast("array<int>"))

    def bind(e: Column) -> Column:
        matches = F.filter(positions, lambda k: F.get(cells, k) == e["header"])
        return F.get(matches, e["occurrence"] - 1)

    # The contract is projected as a column first: Spark evaluates subqueries
    # only outside lambda functions.
    hdr = export_rows.where(F.col("row_num") == 0).select(*key, "cells",
                                                          spec.alias("entries"))
    bound = hdr.withColumn("cell_index", F.transform("entries", bind))
    return bound.withColumn("rejected", F.exists("cell_index", lambda i: i.isNull()))


def resolve_headers(bindings: DataFrame, key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """One row per upload and contract entry with the bound cell position."""
    pairs = F.transform("entries", lambda e, i: F.struct(
        e["position"].alias("position"), e["column_name"].alias("column_name"),
        F.get(F.col("cell_index"), i).alias("cell_index")))
    return bindings.select(*key, F.inline(pairs))


def validate_headers(bindings: DataFrame, contract: DataFrame,
                     key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """Missing and unknown headers per upload, and whether the upload is rejected.

    'missing': a contract header with unbound entries (n of them); 'unknown':
    a non-blank header cell whose text is not in the contract (n occurrences).
    Surplus copies of known headers are not problems.  Uploads without
    problems give no rows.
    """
    entries = F.transform("entries", lambda e, i: F.struct(
        e["header"].alias("header"), F.get(F.col("cell_index"), i).alias("idx")))
    missing = (bindings.select(*key, F.inline(entries)).where(F.col("idx").isNull())
               .groupBy(*key, "header").agg(F.count(F.lit(1)).cast("int").alias("n"))
               .withColumn("problem", F.lit("missing")))
    known = contract.select(F.col("header").alias("_known")).distinct()
    cells = bindings.select(*key, F.explode("cells").alias("header"))
    cells = cells.where(F.col("header").isNotNull() & (strip_text("header") != ""))
    unknown = (cells.join(F.broadcast(known), cells["header"] == known["_known"], "left_anti")
               .groupBy(*key, "header").agg(F.count(F.lit(1)).cast("int").alias("n"))
               .withColumn("problem", F.lit("unknown")))
    flags = bindings.select(*key, "rejected")
    return (missing.unionByName(unknown).join(flags, list(key))
            .select(*key, "header", "problem", "n", "rejected"))


def _normalise(cell: Column) -> Column:
    return F.when(cell.isin(*rules.MISSING_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def parse_rows(export_rows: DataFrame, accepted: DataFrame, key: Sequence[str] = UPLOAD_KEY,
               extra: Sequence[str] = ()) -> DataFrame:
    """Data rows of the uploads in ``accepted`` (``file_name, received_at,
    cell_index``) as 87-element payload arrays, missing tokens as NULL, with
    the original ``cells`` and the ``extra`` columns."""
    data = export_rows.where(F.col("row_num") >= 1)
    joined = data.join(accepted, list(key))
    payload = F.transform("cell_index", lambda i: _normalise(F.get(F.col("cells"), i)))
    return joined.select(*key, "row_num", payload.alias("payload"), "cells", *extra)


def parse_exports(export_rows: DataFrame, bindings: DataFrame) -> DataFrame:
    """Data rows of accepted uploads as payload arrays (see ``parse_rows``).

    The bindings (one row per upload) are broadcast after a size check.
    """
    accepted = bindings.where(~F.col("rejected")).select(*UPLOAD_KEY, "cell_index")
    accepted = broadcast_if_small(accepted, MAX_BROADCAST_UPLOADS, "upload header bindings")
    return parse_rows(export_rows, accepted)


def has_waybill() -> Column:
    """A parsed row can be keyed: its waybill is neither NULL nor empty."""
    wb = F.col("payload")[0]
    return wb.isNotNull() & (wb != "")


def staged_batch(parsed: DataFrame, key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """Keyed rows of every accepted upload, one per upload and waybill, with lineage.

    Inside an upload the row with the highest row number wins.  The window
    partitions by upload and waybill, so groups are tiny; Spark applies the
    ``rn = 1`` limit before the shuffle.
    """
    keyed = parsed.where(has_waybill()).withColumn("waybill", F.col("payload")[0])
    last = Window.partitionBy(*key, "waybill").orderBy(F.desc("row_num"))
    kept = keyed.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1)
    return kept.select(
        *key, "waybill", "payload",
        F.col("file_name").alias("source_file"),
        period_from_filename("file_name").alias("period"),
        "row_num",
        F.col("received_at").alias("imported_at"),
        F.to_date("received_at").alias("snapshot_date"))


def quarantine(parsed: DataFrame, key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """Data rows of accepted uploads that cannot be keyed, with their original cells."""
    return parsed.where(~has_waybill()).select(
        *key, "row_num", F.lit("missing waybill").alias("problem"), "cells")


def load_preview(parsed: DataFrame, inventory: DataFrame, columns: list[str],
                 rows: int = 10, width: int = 10) -> DataFrame:
    """First ``rows`` data rows of each accepted upload, first ``width`` contract columns.

    ``columns`` are the payload column names in contract order.
    """
    head = parsed.where(F.col("row_num") <= rows)
    sizes = inventory.select(*UPLOAD_KEY, "data_rows", "header_cells")
    return head.join(sizes, list(UPLOAD_KEY)).select(
        *UPLOAD_KEY, "data_rows", "header_cells", "row_num",
        *[F.col("payload")[i].alias(columns[i]) for i in range(min(width, len(columns)))])


def repeated_waybills(parsed: DataFrame) -> DataFrame:
    """Waybills occurring in several data rows of one upload, and whether all copies agree.

    Arrays order element-wise with NULLs equal, so the copies agree exactly
    when the smallest and the largest payload are equal.
    """
    keyed = parsed.where(has_waybill()).withColumn("waybill", F.col("payload")[0])
    # Few waybills repeat, so they are found on the key alone before payloads are compared.
    repeats = keyed.groupBy(*UPLOAD_KEY, "waybill").count().where("count > 1").drop("count")
    return (keyed.join(repeats, [*UPLOAD_KEY, "waybill"]).groupBy(*UPLOAD_KEY, "waybill").agg(
        F.count(F.lit(1)).alias("copies"), F.max("row_num").alias("kept_row"),
        F.min("payload").alias("_lo"), F.max("payload").alias("_hi"))
        .select(*UPLOAD_KEY, "waybill", "copies", "kept_row",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def late_uploads(inventory: DataFrame, bindings: DataFrame) -> DataFrame:
    """Uploads whose file-name period is an ISO date before the day they were loaded."""
    period = period_from_filename("file_name")
    iso = F.when(period.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(period, "yyyy-MM-dd"))
    flags = bindings.select(*UPLOAD_KEY, "rejected")
    late = inventory.select(*UPLOAD_KEY, period.alias("period"), "load_date",
                            iso.alias("_pdate")).where(F.col("_pdate") < F.col("load_date"))
    return late.join(flags, list(UPLOAD_KEY), "left").select(
        *UPLOAD_KEY, "period", "load_date",
        F.datediff("load_date", "_pdate").alias("days_late"),
        F.coalesce(F.col("rejected"), F.lit(True)).alias("rejected"))
