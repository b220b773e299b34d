"""Origin, brand, state and time reports over the enriched, corrected facts.

Every report aggregates first and orders or ranks afterwards, so windows and
global orderings only ever see aggregated groups, never raw rows.  The number
of origins and brands is bounded by the brand lookup, which is size-checked
before it is broadcast; per-state and per-month groups are bounded by
states x origins and months x origins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.functions import lenient_double, state_key
from tablefuse.operators.match import contains_join
from tablefuse.operators.rank import (desc_order, group_sum, ordered_positions,
                                      share_of_total, top_k)


def _origin(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("country_of_origin", "origin")


def group_sum_by_origin(totals: DataFrame) -> DataFrame:
    """Total thefts and matched pairs per country of origin (NULL origin is a group), from totals per vehicle text."""
    return _origin(totals.groupBy("country_of_origin").agg(
        F.sum("thefts").alias("total_thefts"), F.sum("rows").alias("matched_rows")))


def origin_totals(facts: DataFrame) -> DataFrame:
    """Total thefts per origin: ``origin``, ``total_thefts``."""
    return _origin(group_sum(facts, ["country_of_origin"], "thefts", "total_thefts"))


def origin_report(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` origins with the largest totals, ties by origin, in ranking order."""
    return top_k(origin_totals(facts), ["origin"], "total_thefts", k)


def top_k_groups(facts: DataFrame, k: int = 5) -> DataFrame:
    """``origin_report`` with an explicit 1-based ``position`` column first."""
    top = top_k(origin_totals(facts), ["origin"], "total_thefts", k, position="position")
    return top.select("position", "origin", "total_thefts")


def sort_origins_desc(facts: DataFrame) -> DataFrame:
    """Every origin numbered by total descending (NULL totals last, ties by origin)."""
    ranked = ordered_positions(origin_totals(facts), ["origin"], "total_thefts")
    return ranked.select("position", "origin", "total_thefts")


def share_by_origin(facts: DataFrame) -> DataFrame:
    """Each origin's percentage of all matched thefts (unmatched rows are not in the denominator)."""
    return share_of_total(origin_totals(facts), "total_thefts")


def share_by_brand(facts: DataFrame) -> DataFrame:
    """Each brand's percentage of all matched thefts; a brand with two origins is one row."""
    totals = group_sum(facts, ["car_brand"], "thefts", "total_thefts")
    return share_of_total(totals, "total_thefts")


def thefts_by_state_and_origin(facts: DataFrame) -> DataFrame:
    """Totals per (normalised state, origin) with the origin's share of the state's total."""
    keyed = facts.withColumn("state_key", state_key("state"))
    totals = _origin(group_sum(keyed, ["state_key", "country_of_origin"], "thefts",
                               "total_thefts", rows="rows"))
    return share_of_total(totals, "total_thefts", "state_share_pct", within=["state_key"]).select(
        "state_key", "origin", "total_thefts", "rows", "state_share_pct")


def top_origins_per_state(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` origins with the most thefts in each state, positions 1..k."""
    totals = thefts_by_state_and_origin(facts).filter(
        F.col("state_key").isNotNull() & F.col("total_thefts").isNotNull())
    w = Window.partitionBy("state_key").orderBy(*desc_order("total_thefts", ["origin"]))
    return (totals.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("state_key", "position", "origin", "total_thefts"))


def monthly_origin_totals(facts: DataFrame) -> DataFrame:
    """Totals and distinct reporting agencies per (report month, origin)."""
    return _origin(facts.groupBy("report_month", "country_of_origin").agg(
        F.sum("thefts").alias("total_thefts"),
        F.countDistinct("agency").alias("agencies")))


def origin_share_by_month(facts: DataFrame) -> DataFrame:
    """Each origin's percentage of the month's matched thefts."""
    totals = _origin(group_sum(facts, ["report_month", "country_of_origin"], "thefts",
                               "total_thefts"))
    return share_of_total(totals, "total_thefts", within=["report_month"]).withColumn(
        "share_pct", F.when(F.col("total_thefts").isNotNull(), F.col("share_pct")))


def vehicle_age_profile(facts: DataFrame) -> DataFrame:
    """Thefts by vehicle age (report year minus model year) per origin."""
    aged = (facts.filter(F.col("model_year").isNotNull())
            .withColumn("age", (F.year("report_month") - F.col("model_year")).cast("int")))
    return _origin(group_sum(aged, ["country_of_origin", "age"], "thefts", "total_thefts",
                             rows="rows")).select("origin", "age", "total_thefts", "rows")


def origin_rank_by_year(facts: DataFrame) -> DataFrame:
    """Yearly rank of each origin (gaps after ties) and its change from the year before."""
    yearly = _origin(group_sum(facts.withColumn("report_year", F.year("report_month")),
                               ["report_year", "country_of_origin"], "thefts", "total_thefts"))
    by_year = Window.partitionBy("report_year").orderBy(F.col("total_thefts").desc_nulls_last())
    ranked = yearly.withColumn("year_rank", F.rank().over(by_year))
    by_origin = Window.partitionBy("origin").orderBy("report_year")
    prev_year = F.lag("report_year").over(by_origin)
    prev_rank = F.when(prev_year == F.col("report_year") - 1, F.lag("year_rank").over(by_origin))
    return (ranked.withColumn("prev_rank", prev_rank)
            .withColumn("rank_change", F.col("prev_rank") - F.col("year_rank"))
            .select(F.col("report_year").cast("int"), "origin", "total_thefts",
                    F.col("year_rank").cast("int"), F.col("prev_rank").cast("int"),
                    F.col("rank_change").cast("int")))


def correction_impact_by_origin(facts_with_original: DataFrame, original: str) -> DataFrame:
    """Before and after totals per origin, from one pass over the corrected facts.

    ``facts_with_original`` is ``corrected_facts`` carrying the uncorrected
    count in column ``original``; both totals and the number of changed pairs
    come from a single aggregation.
    """
    before = F.sum(original)
    after = F.sum("thefts")
    changed = F.sum(F.when(~F.col("thefts").eqNullSafe(F.col(original)), 1).otherwise(0))
    out = facts_with_original.groupBy("country_of_origin").agg(
        before.alias("before_total"), after.alias("after_total"),
        changed.cast("bigint").alias("changed_rows"))
    delta = F.coalesce(F.col("after_total"), F.lit(0)) - F.coalesce(F.col("before_total"), F.lit(0))
    return _origin(out).select("origin", "before_total", "after_total", delta.alias("delta"),
                               "changed_rows")


def origin_report_compat(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """The report exactly as the legacy job computes it.

    All raw rows (repeats, stale deliveries), every lookup row (repeats kept),
    counts read leniently so comma-grouped ones are lost, no corrections, a
    DOUBLE total under the generated name ``sum(Thefts)``, all groups.
    """
    facts = reports.select("make_model", "thefts")
    lookup = brands.select("car_brand", "country_of_origin")
    joined = contains_join(facts, lookup, "make_model", "car_brand")
    totals = joined.groupBy(F.col("country_of_origin").alias("Origin")).agg(
        F.sum(lenient_double("thefts")).alias("sum(Thefts)"))
    return totals.orderBy(F.col("sum(Thefts)").desc_nulls_last(), F.col("Origin").asc_nulls_last())


def compat_vs_default_report(compat: DataFrame, default: DataFrame) -> DataFrame:
    """Origin totals of the legacy reading beside the corrected, fully parsed ones.

    ``compat`` is ``origin_report_compat``; ``default`` is ``origin_totals``
    of the corrected facts.  Both have one row per origin, so the full outer
    join on a NULL-safe origin is a join of two small aggregates.
    """
    c = ordered_positions(compat.select(F.col("Origin").alias("c_origin"),
                                        F.col("sum(Thefts)").alias("compat_total")),
                          ["c_origin"], "compat_total", "compat_position")
    d = ordered_positions(default.select(F.col("origin").alias("d_origin"),
                                         F.col("total_thefts").alias("default_total")),
                          ["d_origin"], "default_total", "default_position")
    joined = c.join(d, c["c_origin"].eqNullSafe(d["d_origin"]), "full")
    return joined.select(
        F.when(F.col("compat_position").isNotNull(), F.col("c_origin"))
        .otherwise(F.col("d_origin")).alias("origin"),
        "compat_total", "default_total",
        F.col("compat_position").cast("int"), F.col("default_position").cast("int"))


def approx_distinct_models_by_origin(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicle texts per origin."""
    return _origin(facts.groupBy("country_of_origin").agg(
        F.approx_count_distinct("make_model", rsd).cast("double").alias("approx_models")))


def sampled_origin_shares(facts: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate each origin's share of thefts from a sample of report lines.

    Sampling is a Bernoulli draw on a hash of (source_file, line_no, seed):
    a line is in or out together with every brand it matched, the draw is
    repeatable whatever the partitioning, and a recomputed task draws the
    same lines.  Totals are scaled by 1/fraction.  ``share_se_pct`` is the
    linearised standard error of the share R = S_o / S under Bernoulli
    sampling: sqrt((1 - f) * ((1 - R)^2 Q_o + R^2 (Q - Q_o))) / S, where S
    and Q are the sampled sum and sum of squares of counts (Q_o, S_o within
    the origin); pairs are treated as independent draws.
    """
    h = F.xxhash64("source_file", "line_no", F.lit(seed))
    bucket = F.pmod(h, F.lit(1_000_000))
    sample = facts.filter(bucket < F.lit(int(round(fraction * 1_000_000))))
    per_origin = _origin(sample.groupBy("country_of_origin").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.sum("thefts").alias("s_o"),
        F.sum(F.col("thefts") * F.col("thefts")).alias("q_o")))
    everything = Window.partitionBy()
    total, squares = F.sum("s_o").over(everything), F.sum("q_o").over(everything)
    share = F.col("s_o").cast("double") / total
    var = F.lit(1.0 - fraction) * ((1 - share) * (1 - share) * F.col("q_o")
                                   + share * share * (squares - F.col("q_o")))
    return per_origin.select(
        "origin", "sampled_rows",
        (F.col("s_o") / F.lit(fraction)).alias("estimated_thefts"),
        (share * 100.0).alias("share_pct"),
        (F.sqrt(var) / total * 100.0).alias("share_se_pct"),
        F.lit(fraction).alias("fraction"))
