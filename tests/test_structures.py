"""Header binding, cell parsing, the replay rules, the message layout and positions.

All waybills, couriers, points and file names below are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.operators.chase import courier_digest
from dwellwatch.operators.load import replay
from dwellwatch.operators.ranking import ordered_positions
from dwellwatch.sources import exports

T0 = dt.datetime(2026, 4, 1, 9, 0, 0)
ROWS = "file_name string, received_at timestamp_ntz, row_num bigint, cells array<string>"


def contract(spark, headers):
    return spark.createDataFrame([(i, h, f"c{i}") for i, h in enumerate(headers)],
                                 "position int, header string, column_name string")


def test_headers_bind_by_text_and_occurrence(spark):
    con = contract(spark, ["W", "H", "X", "H"])
    rows = [
        ("reordered.xlsx", T0, 0, ["H", "extra", "X", "W", "H"]),
        ("missing.xlsx", T0, 0, ["W", "H", "X"]),
        ("fourth.xlsx", T0, 0, ["H", "W", "H", "X", "H", "H", " ", None]),
    ]
    b = exports.header_bindings(spark.createDataFrame(rows, ROWS), con)
    got = {r["file_name"]: (list(r["cell_index"]), r["rejected"]) for r in b.collect()}
    assert got["reordered.xlsx"] == ([3, 0, 2, 4], False)
    assert got["missing.xlsx"] == ([0, 1, 2, None], True)
    assert got["fourth.xlsx"] == ([1, 0, 3, 2], False)
    problems = {(r["file_name"], r["header"], r["problem"], r["n"])
                for r in exports.validate_headers(b, con).collect()}
    assert problems == {("reordered.xlsx", "extra", "unknown", 1),
                        ("missing.xlsx", "H", "missing", 1)}


def test_cells_become_null_only_for_missing_tokens(spark):
    con = contract(spark, ["W", "A", "B", "C", "D"])
    rows = [("f.xlsx", T0, 0, ["W", "A", "B", "C", "D"]),
            ("f.xlsx", T0, 1, ["wb1", "N/A", " ", "00123", ""]),
            ("f.xlsx", T0, 2, ["wb2", None, "#N/A N/A", "nan"])]
    b = exports.header_bindings(spark.createDataFrame(rows, ROWS), con)
    parsed = {r["row_num"]: list(r["payload"]) for r in
              exports.parse_exports(spark.createDataFrame(rows, ROWS), b).collect()}
    assert parsed[1] == ["wb1", None, " ", "00123", None]
    assert parsed[2] == ["wb2", None, None, None, None]


STATE = "waybill string, payload array<string>, source_file string, period string, " \
        "row_num bigint, imported_at timestamp_ntz, snapshot_date date"
COLS = ["waybill", "courier", "point_state", "inbound_at", "last_scan_at"]


def _state(spark, rows):
    return spark.createDataFrame(rows, STATE)


def test_upsert_overwrites_with_null_and_same_day_purge(spark):
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    t1 = dt.datetime(2026, 4, 2, 8, 0)
    t2 = dt.datetime(2026, 4, 2, 9, 0)
    t3 = dt.datetime(2026, 4, 2, 10, 0)
    initial = _state(spark, [
        ("w1", ["w1", "Ana", "PA", None, None], "old.xlsx", "p", 1, T0, d1),
        ("w2", ["w2", "Bia", "PA", None, None], "old.xlsx", "p", 2, T0, d1)])
    staged = spark.createDataFrame([
        ("w1", ["w1", None, "PA", None, None], "a.xlsx", "p", 1, t1, d2, 1),
        ("w2", ["w2", "Bia", "PA", None, None], "a.xlsx", "p", 2, t1, d2, 1),
        ("w2", ["w2", "Bia", "AM", None, None], "a.xlsx", "p", 1, t2, d2, 2),
        ("w3", ["w3", "Caio", "PA", None, None], "b.xlsx", "p", 1, t3, d2, 3)],
        STATE + ", load_order int")
    uploads = spark.createDataFrame([
        ("a.xlsx", t1, 1, d2, True), ("a.xlsx", t2, 2, d2, True), ("b.xlsx", t3, 3, d2, True)],
        "file_name string, received_at timestamp_ntz, load_order int, load_date date, "
        "accepted boolean")
    r = replay(initial, staged, uploads, COLS)
    upserted = {x["waybill"]: x["payload"][1] for x in r.upserted().collect()}
    assert upserted["w1"] is None
    # The same name uploaded again the same day does not purge its own rows;
    # a different name does.
    purged = {(x["waybill"], x["removed_by"]) for x in r.purged().collect()}
    assert purged == {("w1", "b.xlsx"), ("w2", "b.xlsx")}
    assert [x["waybill"] for x in r.final_state().collect()] == ["w3"]


def test_next_state_with_repeated_and_missing_waybills(spark):
    day, later = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    arrived = [dt.datetime(2026, 4, 2, hour) for hour in (8, 9)]
    initial = _state(spark, [(w, [w, name, "PA", None, None], "old.xlsx", "p", i, T0, day) for i, (w, name) in enumerate(
        [("w1", "Ana"), ("w1", "Bia"), ("w2", "Caio"), ("w2", "Davi"), (None, "Eva")])])
    staged = spark.createDataFrame(
        [("w1", ["w1", name, "PA", None, None], "a.xlsx", "p", 1, at, later, order)
         for order, (name, at) in enumerate(zip(("Fabio", "Gil"), arrived), 1)], STATE + ", load_order int")
    uploads = spark.createDataFrame(
        [("a.xlsx", at, order, later, True) for order, at in enumerate(arrived, 1)],
        "file_name string, received_at timestamp_ntz, load_order int, load_date date, accepted boolean")
    # Both copies of an uploaded parcel give way to its last row; all other rows stay as they are.
    r = replay(initial, staged, uploads, COLS)
    for rows in (r.final_state(), r.upserted()):
        assert sorted(x["payload"][1] for x in rows.collect()) == ["Caio", "Davi", "Eva", "Gil"]


QUEUED = "point string, courier string, waybill string, days_at_point int, is_alert boolean, " \
         "alert_label string, supervisor string, queue string"


def test_digest_layout(spark):
    rows = [
        ("P1", "Ana", "w1", 5, True, "🚨 Interceptado", "Sup", "com_ent"),
        ("P1", "Ana", "w2", None, False, None, "Sup", "com_ent"),
        ("P1", "Ana", "w3", 9, False, None, "Sup", "com_ent"),
        ("P1", "Bia", "w4", 2, True, "🔄 Clima", "Sup", "com_ent"),
        ("P2", "Caio", "w5", None, False, None, None, "com_ent"),
        ("P2", "Caio", "w6", None, False, None, None, "recebido"),
    ]
    lines = [r["line"] for r in courier_digest(spark.createDataFrame(rows, QUEUED), " ")
             .orderBy("line_no").collect()]
    assert lines == [
        "\n📍 *P1* — 4 pedido(s) | Sup: Sup",
        "\n  👤 *Ana* — 3 pedido(s) · max 9d no DSP",
        "    ⚠️ *Casos críticos:*",
        "    🚨 w1 · 5d · 🚨 Interceptado",
        "    ─────────",
        "    • w3 · 9d",
        "    • w2 · —",
        "\n  👤 *Bia* — 1 pedido(s) · max 2d no DSP",
        "    ⚠️ *Casos críticos:*",
        "    🚨 w4 · 2d · 🔄 Clima",
        "\n📍 *P2* — 1 pedido(s) | Sup: —",
        "\n  👤 *Caio* — 1 pedido(s) · max s/ data",
        "    • w5 · —",
        "\n" + "─" * 35,
        "⏰ Aguardo posicionamento até *18h de hoje*.",
        rules.DIGEST_CLOSING,
    ]


def test_digest_of_empty_queue_is_the_footer(spark):
    empty = spark.createDataFrame([], QUEUED)
    lines = [r["line"] for r in courier_digest(empty, "17h").orderBy("line_no").collect()]
    assert lines == ["\n" + "─" * 35, "⏰ Aguardo posicionamento até *17h*.", rules.DIGEST_CLOSING]


def test_positions_in_a_hot_group_equal_row_number(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.8 else f"g{rnd.randint(0, 20)}",
             rnd.choice([None] + list(range(40))), f"w{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "grp string, days int, waybill string")
    order = [F.desc_nulls_last("days"), F.asc("waybill")]
    got = ordered_positions(df, ["grp"], order, num_partitions=7).select("waybill", "pos")
    want = df.select("waybill", F.row_number().over(
        Window.partitionBy("grp").orderBy(*order)).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())
