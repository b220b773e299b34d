"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the tables it needs with their declared schemas, builds its plan
from the library's operators and returns the result as a lazy DataFrame;
the caller decides the sink.  Jobs that must write files (exports, stored
tables, incremental loads, streams) live in ``tablefuse.plans.storage`` and
``tablefuse.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefuse.functions import parse_int
from tablefuse.operators.match import contains_join as substring_join
from tablefuse.operators.rank import rank_within
from tablefuse.plans import agencies, attribution, corrections, facts, insights, models, quality, reports, suggestions, summaries
from tablefuse.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _corrected(t: Tables, keep_original: str | None = None) -> DataFrame:
    return facts.corrected_facts(t.theft_reports, t.brand_origins, t.theft_updates,
                                 keep_original=keep_original)


def _corrected_totals(t: Tables) -> DataFrame:
    """Corrected thefts per vehicle text, brand and origin."""
    return facts.enriched_model_totals(facts.corrected_reports(_current(t), t.theft_updates), t.brand_origins)


def _enriched(t: Tables) -> DataFrame:
    return facts.enriched_facts(t.theft_reports, t.brand_origins)


def _current(t: Tables) -> DataFrame:
    return facts.current_reports(t.theft_reports)


def _corrected_rows(t: Tables) -> DataFrame:
    """Current rows with corrected counts, no brand join (unmatched models count)."""
    return facts.corrected_reports(_current(t), t.theft_updates)


# Parsing and projection


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty report row with its count and model year parsed to integers; raw texts kept."""
    return quality.clean_counts(_t(spark, data_dir).theft_reports)


def lenient_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report row with the count read as an implicit string-to-double cast reads it."""
    return quality.lenient_numeric_cast(_t(spark, data_dir).theft_reports)


def reference_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows reduced to model, year, count and state under the legacy column names."""
    return quality.reference_projection(_t(spark, data_dir).theft_reports)


def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current copy of each report line: latest delivery per file, copies and empty lines dropped."""
    return _current(_t(spark, data_dir)).select(
        "source_file", "line_no", "agency", "report_month", "loaded_at", "state", "rank",
        "make_model", "model_year", "thefts")


# Enrichment and corrections


def contains_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report row paired with every lookup row (repeats kept) whose brand it contains."""
    t = _t(spark, data_dir)
    rows = t.theft_reports.select("source_file", "line_no", "loaded_at", "make_model")
    return substring_join(rows, t.brand_origins.select("car_brand", "country_of_origin"),
                "make_model", "car_brand")


def enriched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, parsed report rows paired with each brand whose name their vehicle text contains."""
    return _enriched(_t(spark, data_dir))


def corrected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched rows with the winning correction per key overlaid on the count."""
    return _corrected(_t(spark, data_dir))


def unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report rows that no brand matches, which the enriched table loses."""
    t = _t(spark, data_dir)
    return facts.unmatched_facts(t.theft_reports, t.brand_origins)


def corrections_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows left-joined to every correction of their key (repeats multiply)."""
    t = _t(spark, data_dir)
    return corrections.corrections_left_join(t.theft_reports, t.theft_updates)


def latest_correction_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction in force per key: latest submission, ties to the larger id."""
    return corrections.latest_correction_per_key(_t(spark, data_dir).theft_updates)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with corrected counts and a flag telling whether a correction applied."""
    t = _t(spark, data_dir)
    return corrections.apply_updates_to_reports(t.theft_reports, t.theft_updates)


def corrected_facts_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections applied as the legacy job applies them: raw-text keys, repeats multiply."""
    t = _t(spark, data_dir)
    return corrections.corrected_facts_compat(t.theft_reports, t.brand_origins, t.theft_updates)


def update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per correction: no_target, null_value, superseded, changed or unchanged."""
    t = _t(spark, data_dir)
    return corrections.update_audit(t.theft_reports, t.brand_origins, t.theft_updates)


def correction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that could not be applied, counted per agency and status."""
    t = _t(spark, data_dir)
    audit = corrections.update_audit(t.theft_reports, t.brand_origins, t.theft_updates)
    return corrections.correction_backlog(audit, t.theft_updates)


def correction_apply_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every correction that targeted a current report line, in submission order, the one in force marked."""
    t = _t(spark, data_dir)
    return corrections.correction_apply_history(t.theft_reports, t.theft_updates)


def report_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report month's total as known 1 to 12 months later, beside its final total."""
    t = _t(spark, data_dir)
    return corrections.report_month_completeness(t.theft_reports, t.theft_updates)


def rank_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line's dense rank by corrected count within its file, beside the supplied rank."""
    t = _t(spark, data_dir)
    rows = facts.corrected_reports(_current(t), t.theft_updates)
    ranked = rank_within(rows.select("source_file", "line_no", "thefts", parse_int("rank").alias("old_rank")),
                         ["source_file"], "thefts", "new_rank")
    changed = F.when(F.col("old_rank").isNotNull() & F.col("new_rank").isNotNull(),
                     F.col("old_rank") != F.col("new_rank"))
    return ranked.select("source_file", "line_no", "thefts", "old_rank",
                         F.col("new_rank").cast("int"), changed.alias("rank_changed"))


# Origin reports


def group_sum_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected thefts and matched pairs per country of origin."""
    return reports.group_sum_by_origin(_corrected_totals(_t(spark, data_dir)))


def origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five origins with the most corrected, fully parsed thefts."""
    return reports.origin_report(_corrected_totals(_t(spark, data_dir)), 5)


def top_k_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` origins with the largest uncorrected, fully parsed totals, with positions."""
    t = _t(spark, data_dir)
    return reports.top_k_groups(facts.enriched_model_totals(facts.parsed(_current(t)), t.brand_origins), k)


def sort_origins_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin numbered by corrected total, largest first, ties by origin."""
    return reports.sort_origins_desc(_corrected_totals(_t(spark, data_dir)))


def share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's percentage of all matched, corrected thefts."""
    return reports.share_by_origin(_corrected_totals(_t(spark, data_dir)))


def share_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's percentage of all matched, corrected thefts."""
    return reports.share_by_brand(_corrected_totals(_t(spark, data_dir)))


def origin_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin's total as the legacy job computed it: raw rows, lenient cast, no corrections."""
    t = _t(spark, data_dir)
    return reports.origin_report_compat(t.theft_reports, t.brand_origins)


def compat_vs_default_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy and corrected origin totals side by side with their positions."""
    t = _t(spark, data_dir)
    compat = reports.origin_report_compat(t.theft_reports, t.brand_origins)
    return reports.compat_vs_default_report(compat, reports.origin_totals(_corrected_totals(t)))


def correction_impact_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, totals before and after corrections and the number of changed pairs."""
    return reports.correction_impact_by_origin(
        _corrected(_t(spark, data_dir), keep_original="_original"), "_original")


def enriched_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, current, enriched and unmatched tables in one row."""
    t = _t(spark, data_dir)
    return quality.enriched_row_count(t.theft_reports, _current(t), facts.brand_lookup(t.brand_origins))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` enriched rows in (source_file, line_no, car_brand, origin) order."""
    keys = ["source_file", "line_no", "car_brand", "country_of_origin"]
    return (_enriched(_t(spark, data_dir))
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)
            .select("source_file", "line_no", "make_model", "model_year", "thefts", "state",
                    "car_brand", "country_of_origin"))


def repartition_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched rows hash-partitioned so each model year sits in one partition."""
    return (_enriched(_t(spark, data_dir)).repartition("model_year")
            .select("source_file", "line_no", "make_model", "model_year", "thefts", "state",
                    "car_brand", "country_of_origin"))


def thefts_by_state_and_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected thefts per (state, origin) with the origin's share of the state."""
    return reports.thefts_by_state_and_origin(_corrected(_t(spark, data_dir)))


def top_origins_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three origins with the most corrected thefts in each state."""
    return reports.top_origins_per_state(_corrected(_t(spark, data_dir)))


def monthly_origin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected thefts and reporting agencies per report month and origin."""
    return reports.monthly_origin_totals(_corrected(_t(spark, data_dir)))


def origin_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's percentage of the month's matched, corrected thefts."""
    return reports.origin_share_by_month(_corrected(_t(spark, data_dir)))


def vehicle_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected thefts by vehicle age at report time, per origin."""
    return reports.vehicle_age_profile(_corrected(_t(spark, data_dir)))


def origin_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's yearly rank by corrected thefts and its change from the year before."""
    return reports.origin_rank_by_year(_corrected(_t(spark, data_dir)))


def approx_distinct_models_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicle texts per origin (HyperLogLog++)."""
    return reports.approx_distinct_models_by_origin(_enriched(_t(spark, data_dir)))


def sampled_origin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin shares estimated from a repeatable hash sample of report lines, with standard errors."""
    t = _t(spark, data_dir)
    return reports.sampled_origin_shares(_enriched(t))


# Models


def top_models_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most stolen normalised models per state by corrected counts (ties kept)."""
    return models.top_models_per_state(_corrected_rows(_t(spark, data_dir)))


def model_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised model, corrected thefts per report year and the change from the year before."""
    return models.model_year_over_year(_corrected_rows(_t(spark, data_dir)))


def approx_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty normalised models with the largest totals over all current lines."""
    return models.approx_top_models(_current(_t(spark, data_dir)))


def approx_count_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of per-line counts per state."""
    return models.approx_count_quantiles_by_state(_current(_t(spark, data_dir)))


def multi_brand_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose vehicle text matches two or more brand rows."""
    t = _t(spark, data_dir)
    return models.multi_brand_matches(_current(t), t.brand_origins)


def unmatched_brand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows grouped by their first word, the likely missing brand."""
    t = _t(spark, data_dir)
    return models.unmatched_brand_candidates(facts.unmatched_facts(t.theft_reports, t.brand_origins))


def contains_join_large_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows paired with every model-family pattern they contain, without broadcasting."""
    t = _t(spark, data_dir)
    return models.contains_join_large_lookup(_current(t), t.model_patterns)


def brand_pattern_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the brand lookup and the model-family lookup name different brands."""
    t = _t(spark, data_dir)
    return models.brand_pattern_disagreement(_current(t), t.brand_origins, t.model_patterns)


def single_brand_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with corrected counts and at most one brand each, from the brand or the model-family lookup."""
    t = _t(spark, data_dir)
    return models.single_brand_attribution(_corrected_rows(t), t.brand_origins, t.model_patterns)


def model_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one model grouped by equal normal forms or shared patterns, to closure."""
    t = _t(spark, data_dir)
    return models.model_variant_clusters(_current(t), t.model_patterns)


# Load monitoring and checks


def late_delivery_report(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Deliveries that arrived more than ``days`` days after the end of their report month."""
    return quality.late_delivery_report(_t(spark, data_dir).theft_reports, days)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that changed between a file's latest delivery and the one before it."""
    return quality.redelivery_changes(_t(spark, data_dir).theft_reports)


def report_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per delivery with its size, empty lines, unparsable counts and total."""
    return quality.report_file_summary(_t(spark, data_dir).theft_reports)


def rank_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose supplied rank is not the dense rank of their count in the file."""
    return quality.rank_consistency_check(_current(_t(spark, data_dir)))


def state_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw state spelling with its row count and the number of spellings of its key."""
    return quality.state_spelling_variants(_t(spark, data_dir).theft_reports)


def agency_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies, files and lines per state and report month."""
    return quality.agency_reporting_coverage(_current(_t(spark, data_dir)))


def missing_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months for which an agency sent no export."""
    t = _t(spark, data_dir)
    return quality.missing_report_periods(t.theft_reports, t.report_lines)


def brand_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the brand lookup: repeats, conflicts, blanks, padding, brands inside brands."""
    return quality.brand_lookup_check(_t(spark, data_dir).brand_origins)


def pattern_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the model-family lookup: repeats, conflicts, blanks, padding, short patterns."""
    return quality.pattern_lookup_check(_t(spark, data_dir).model_patterns)


# Forecasts, anomalies and suggestions


def theft_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's thefts per origin from the monthly corrected series, with a backtest."""
    return insights.theft_count_forecast(reports.monthly_origin_totals(_corrected(_t(spark, data_dir))))


def count_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose count is implausible against the same agency and model's history."""
    return insights.count_anomaly_flags(_current(_t(spark, data_dir)))


def origin_guess_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested origins for unmatched rows, learned from matched rows."""
    t = _t(spark, data_dir)
    return insights.origin_guess(_enriched(t), facts.unmatched_facts(t.theft_reports, t.brand_origins))


def brand_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For vehicle texts without a listed brand, the brands that they most likely misspell."""
    t = _t(spark, data_dir)
    return suggestions.brand_spelling_suggestions(facts.unmatched_facts(t.theft_reports, t.brand_origins), t.brand_origins)


def correction_target_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For corrections that hit no line, the line that they probably mean."""
    t = _t(spark, data_dir)
    return suggestions.correction_target_suggestions(_current(t), t.theft_updates)


# Attribution over time, agencies, states


def brand_attribution_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's brand by the model-family lookup as it was on delivery, beside today's."""
    t = _t(spark, data_dir)
    return attribution.brand_attribution_at_delivery(_current(t), t.model_patterns)


def delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When agencies sent the exports of several months in quick succession."""
    return agencies.delivery_bursts(_t(spark, data_dir).theft_reports)


def agency_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods over which each agency's monthly totals keep to one level."""
    return agencies.agency_level_shifts(_corrected_rows(_t(spark, data_dir)))


def state_model_specialities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each model is stolen in a state than in the whole country."""
    return summaries.state_model_specialities(_corrected_rows(_t(spark, data_dir)))
