"""Threshold rules over page series.

A page series is a long table ``source, series, position, label, value``:
one ordered list of labelled values per (source, series).  A rule binds to a
series by exact (source, series) and picks one entry: by label if it names
one, else by zero-based position (negative counts from the end), else the
last.  Rules and pages are small configuration-sized tables, so these joins
are broadcast by the planner; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import breach_fixed, breach_sigma

SERIES_COLUMNS = ("source", "series", "position", "label", "value")


def bind_rules(rules: DataFrame, series: DataFrame) -> DataFrame:
    """Attach to each rule its series' size, sample deviation and chosen entry.

    Adds ``bound``, ``entries`` (NULL if unbound), ``sigma``,
    ``selected_label`` and ``entry_value``.
    """
    stats = series.groupBy("source", "series").agg(
        F.count("*").cast("int").alias("entries"),
        F.stddev_samp("value").alias("sigma"),
    )
    by_label = series.groupBy("source", "series", "label").agg(
        F.min_by(F.struct("label", "value"), F.col("position")).alias("_by_label")
    )
    by_position = series.select(
        "source", "series", F.col("position").alias("_target"),
        F.struct("label", "value").alias("_by_position"),
    )
    r = rules.withColumnRenamed("label", "rule_label").withColumnRenamed("position", "rule_position")
    r = r.join(stats, ["source", "series"], "left")
    target = (
        F.when(F.col("rule_label").isNotNull(), F.lit(None))
        .when(
            F.col("rule_position").isNotNull(),
            F.when(F.col("rule_position") >= 0, F.col("rule_position")).otherwise(
                F.col("entries") + F.col("rule_position")
            ),
        )
        .otherwise(F.col("entries") - 1)
    )
    r = r.withColumn("_target", target.cast("int"))
    r = r.join(
        by_label.withColumnRenamed("label", "rule_label"), ["source", "series", "rule_label"], "left"
    )
    r = r.join(by_position, ["source", "series", "_target"], "left")
    entry = F.when(F.col("rule_label").isNotNull(), F.col("_by_label")).otherwise(F.col("_by_position"))
    return r.select(
        *[c for c in r.columns if not c.startswith("_")],
        F.col("entries").isNotNull().alias("bound"),
        entry["label"].alias("selected_label"),
        entry["value"].alias("entry_value"),
    )


def evaluate(bound: DataFrame, k: float = 2.0) -> DataFrame:
    """Level, threshold and firing of every bound rule.

    ``fixed``: level is the entry, threshold the rule's, fires if level > threshold.
    ``sigma``: level is the entry, threshold is k times the series' sample
    deviation, fires if |level| > |threshold|.  ``sigma_literal``: level is
    the deviation itself, threshold k times it, same test.  A NULL level or
    threshold never fires; an unbound rule has a NULL level.
    """
    mode = F.col("mode")
    k_sigma = F.lit(k) * F.col("sigma")
    level = (
        F.when(mode == "sigma_literal", F.col("sigma"))
        .when(mode.isin("fixed", "sigma"), F.col("entry_value"))
    )
    threshold = F.when(mode == "fixed", F.col("threshold")).when(
        mode.isin("sigma", "sigma_literal"), k_sigma
    )
    fires = F.when(mode == "fixed", breach_fixed(level, threshold)).otherwise(
        breach_sigma(level, threshold)
    )
    return bound.select(
        "metric",
        threshold.alias("threshold"),
        level.alias("current_level"),
        "description",
        fires.alias("is_anomaly"),
    )


def compose_alerts(report: DataFrame, recipients: DataFrame, sender: str, subject: str,
                   intro: str, footer: str, tagline: str) -> DataFrame:
    """One message per active recipient when any rule fires.

    Addresses are trimmed of white space and lower-cased; equal addresses
    merge.  The body names every fired rule, sorted by code point.  The fired
    names form one scalar (bounded by the rule set), evaluated once.
    """
    fired = report.where(F.col("is_anomaly"))
    names = fired.agg(F.array_join(F.sort_array(F.collect_list("metric")), ", ")).scalar()
    count = fired.agg(F.count("*")).scalar()
    body = F.concat(F.lit(intro), names, F.lit("\n\n"), F.lit(footer), F.lit("\n"), F.lit(tagline))
    address = F.lower(F.regexp_replace(F.col("recipient"), r"^\s+|\s+$", ""))
    active = recipients.where(F.col("active")).select(address.alias("recipient")).distinct()
    return active.where(count > 0).select(
        F.lit(sender).alias("sender"), "recipient", F.lit(subject).alias("subject"), body.alias("body")
    )


def with_sigma(series: DataFrame) -> DataFrame:
    """Attach each series' whole-history sample deviation to every entry (not rolling)."""
    from pyspark.sql import Window

    whole = Window.partitionBy("source", "series")
    return series.withColumn("sigma", F.stddev_samp("value").over(whole))
