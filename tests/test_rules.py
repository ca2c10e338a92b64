"""Hand-built rows for every threshold, NULL path and rule of the labels and filters.

All waybills, names and file names below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import text_date
from dwellwatch.functions.labels import (dwell_band, has_courier, idle_band, severity,
                                         strip_text, urgency_label)
from dwellwatch.operators import worklist as wlops
from dwellwatch.sources.exports import period_from_filename

B1, B2, B3, B4 = rules.DWELL_BANDS


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_period_from_filename(spark):
    names = ["x_2024-03-31.xlsx", "x_1_3_a_7_3.xlsx", "a.b.xlsx", "noext", "r_31_03_A_31_03.xlsx",
             "b_2026-04-01_tarde_1_2_A_3_4.xlsx"]
    got = [r[0] for r in one_col(spark, names, "string")
           .select(period_from_filename("v")).collect()]
    assert got == ["2024-03-31", "1_3_a_7_3", "a.b", "noext", "31_03_A_31_03", "2026-04-01"]


def test_text_date_is_strict(spark):
    values = ["2026-03-31 10:00:00", "31/03/2026 10:00", "--", "-- --", "2026-02-30 00:00:00",
              "2026-3-31", None]
    got = [r[0] for r in one_col(spark, values, "string").select(text_date("v")).collect()]
    assert got == [dt.date(2026, 3, 31), None, None, None, None, None, None]


def test_dwell_band_edges(spark):
    days = [-1, 4, 5, 13, 14, 20, 21, None]
    df = one_col(spark, days, "int")
    got = [tuple(r) for r in df.select(dwell_band("v"), dwell_band("v", rules.UNDATED_BAND))
           .collect()]
    assert [g[0] for g in got] == [B1, B1, B2, B2, B3, B3, B4, None]
    assert got[-1][1] == rules.UNDATED_BAND


def test_idle_band_edges(spark):
    got = [r[0] for r in one_col(spark, [2, 3, 5, 6, 10, 11, None], "int")
           .select(idle_band("v")).collect()]
    i1, i2, i3, i4 = rules.IDLE_BANDS
    assert got == [i1, i2, i2, i3, i3, i4, None]


def test_urgency_labels(spark):
    got = [r[0] for r in one_col(spark, [None, -1, 0, 4, 5, 13, 14, 29, 30], "int")
           .select(urgency_label("v")).collect()]
    assert got == ["⚠️ S/ prazo", "⏳ dentro do prazo (1d)", "🟢 0d — Baixo", "🟢 4d — Baixo",
                   "🟡 5d — Médio", "🟡 13d — Médio", "🟠 14d — Alto", "🟠 29d — Alto",
                   "🔴 30d — CRÍTICO"]


def test_reason_label_strips_unicode_space_and_keeps_others(spark):
    rules_df = spark.createDataFrame(
        [("Cliente ausente", False, True, "🔄 Cliente ausente")],
        "reason string, resolved boolean, chased boolean, alert_label string")
    values = [None, "", " Cliente ausente ", " Cliente ausente ", "Outro ", "Cliente ausente"]
    df = one_col(spark, values, "string").withColumnRenamed("v", "reason")
    from dwellwatch.operators.incidents import with_reason_flags, with_reason_label
    out = with_reason_label(with_reason_flags(df, rules_df), rules_df).collect()
    got = {r["reason"]: (r["reason_label"], r["is_alert"]) for r in out}
    assert got[None] == ("—", False)
    assert got[""] == ("—", False)
    assert got[" Cliente ausente "] == ("🔄 Cliente ausente", False)
    assert got[" Cliente ausente "] == ("🔄 Cliente ausente", False)
    assert got["Outro "] == ("Outro ", False)
    assert got["Cliente ausente"] == ("🔄 Cliente ausente", True)


def test_strip_text_matches_python_strip(spark):
    values = ["\x1c a \t", "　b ", "c", " ", "​d"]
    got = [r[0] for r in one_col(spark, values, "string").select(strip_text("v")).collect()]
    assert got == [v.strip() for v in values]


def test_courier_split(spark):
    got = [r[0] for r in one_col(spark, [None, "", " ", "Ana"], "string")
           .select(has_courier("v")).collect()]
    assert got == [False, False, True, True]


def test_severity(spark):
    df = spark.createDataFrame([(2, 2), (2, 3), (1, 2), (0, 0)], "c long, t long")
    got = [r[0] for r in df.select(severity("c", "t")).collect()]
    assert got == ["🔴", "🟠", "🟡", "🔴"]


def test_min_overdue_zero_keeps_everything(spark):
    df = spark.createDataFrame([("a", -3), ("b", None), ("c", 1)], "waybill string, days_overdue int")
    assert wlops.min_overdue(df, 0).count() == 3
    assert sorted(r[0] for r in wlops.min_overdue(df, 1).collect()) == ["c"]


def test_queue_assignment(spark):
    rows = [("a", True, "Em transferência"), ("b", False, "Recebido no ponto de entrega"),
            ("c", False, "Pacote armazenado"), ("d", False, "Em rota de entrega"),
            ("e", False, "Pedido com anomalia"), ("f", False, "Em rota de entrega "),
            ("g", False, None), ("h", True, None)]
    df = spark.createDataFrame(rows, "waybill string, has_courier boolean, status string")
    got = {r[0]: r[1] for r in wlops.work_queues(df).select("waybill", "queue").collect()}
    assert got == {"a": "com_ent", "b": "recebido", "c": "armaz", "d": "rota_sr",
                   "e": "anom_sr", "f": "other", "g": "other", "h": "com_ent"}


def test_anomaly_filter_ignores_case(spark):
    df = spark.createDataFrame([("a", "Pedido com anomalia"), ("b", "pedido com ANOMALIA "),
                                ("c", None), ("d", "ok")], "waybill string, status string")
    assert sorted(r[0] for r in wlops.anomalies(df).collect()) == ["a", "b"]


def test_supervisor_filter_with_empty_list_keeps_all(spark):
    df = spark.createDataFrame([("a", "S1"), ("b", None)], "waybill string, supervisor string")
    empty = F.array().cast("array<string>")
    assert wlops.by_supervisors(df, empty).count() == 2
    assert wlops.by_supervisors(df, []).count() == 2
    assert [r[0] for r in wlops.by_supervisors(df, ["S1"]).collect()] == ["a"]
