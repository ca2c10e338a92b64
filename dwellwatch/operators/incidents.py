"""Look-ups of the incident rules table.

The rules table names each incident reason exactly as exported, whether it
is already resolved (hidden from the active view), whether it is still
chased, and its alert label.  It is a small catalogue, so joins against it
are broadcast hash joins and the parcel side never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.labels import reason_label, strip_text


def rule_catalogue(incident_rules: DataFrame) -> DataFrame:
    """One row per exact reason text with its flags and alert label."""
    return (incident_rules.groupBy("reason").agg(
        F.bool_or("resolved").alias("_resolved"),
        F.bool_and("chased").alias("_chased"),
        F.min("alert_label").alias("_alert_label")))


def with_reason_flags(df: DataFrame, incident_rules: DataFrame) -> DataFrame:
    """Add ``alert_label`` (exact reason match), ``is_alert`` and ``not_chased``.

    Matching is exact: padded or re-cased copies of a reason are other reasons.
    """
    cat = rule_catalogue(incident_rules).withColumnRenamed("reason", "_rule_reason")
    joined = df.join(cat, df["reason"] == cat["_rule_reason"], "left")
    return (joined.withColumns({
        "alert_label": F.col("_alert_label"),
        "is_alert": F.col("_alert_label").isNotNull(),
        "not_chased": F.coalesce(~F.col("_chased"), F.lit(False)),
        "is_resolved": F.coalesce(F.col("_resolved"), F.lit(False)),
    }).drop("_rule_reason", "_resolved", "_chased", "_alert_label"))


def with_reason_label(df: DataFrame, incident_rules: DataFrame) -> DataFrame:
    """Add ``reason_label``: '—' for no reason, else the alert label of the
    stripped reason, else the reason unchanged."""
    labels = (rule_catalogue(incident_rules).where(F.col("_alert_label").isNotNull())
              .select(F.col("reason").alias("_label_reason"),
                      F.col("_alert_label").alias("_stripped_label")))
    keyed = df.withColumn("_stripped_reason", strip_text("reason"))
    joined = keyed.join(labels, keyed["_stripped_reason"] == labels["_label_reason"], "left")
    return (joined.withColumn("reason_label", reason_label("reason", "_stripped_label"))
            .drop("_stripped_reason", "_label_reason", "_stripped_label"))


def reason_labels(parcels: DataFrame, incident_rules: DataFrame) -> DataFrame:
    """Every distinct reason text of the parcels with its display label and count."""
    counts = parcels.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return with_reason_label(counts, incident_rules).select("reason", "reason_label", "n")
