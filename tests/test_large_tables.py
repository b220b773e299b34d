"""Jobs keep their results, and stay within a machine's memory, when tables or lookups are large; all rows are made up."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tablefuse.operators.deliveries import current_rows
from tablefuse.operators.match import contains_join
from tablefuse.plans import  insights, jobs, quality, storage
from tablefuse.sources.tables import REPORT_FIELDS, SCHEMAS

T0 = dt.datetime(2020, 3, 5, tzinfo=dt.timezone.utc)
MONTH = dt.date(2020, 2, 1)


def report(file, line, rank="1", model="Kumo Swift", thefts="5", agency="A1", at=T0, state="Arden"):
    return (file, line, agency, MONTH, at, state, rank, model, "2001", thefts)


def write_tables(spark, folder, reports, updates=(), brands=(), patterns=None):
    """Store the tables as a job reads them; ``patterns`` may be a DataFrame."""
    rows = {"theft_reports": reports, "theft_updates": updates, "brand_origins": brands, "model_patterns": patterns or ()}
    for name, given in rows.items():
        df = given if hasattr(given, "write") else spark.createDataFrame(list(given), SCHEMAS[name])
        df.write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


def many_patterns(spark):
    """More model patterns than are copied to every task; only the first occurs in a text."""
    n = F.col("id")
    return spark.range(10_001).select(
        n.alias("pattern_id"), F.when(n == 0, "Swift").otherwise(F.concat(F.lit("none "), n)).alias("pattern"),
        F.lit("Zedo").alias("car_brand"), F.lit("Upland").alias("country_of_origin"), F.lit(T0).alias("added_on"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_supplied_ranks_are_checked_without_gathering_all_counts(spark, tmp):
    rows = [report("f", 1, "1", thefts="9"), report("f", 2, "3", thefts="7"), report("f", 3, "2", thefts="7"), report("g", 1, "1")]
    checked = jobs.rank_consistency_check(spark, write_tables(spark, tmp, rows))
    assert "BroadcastHashJoin" not in plan(checked)
    assert [tuple(r) for r in checked.collect()] == [("f", 2, 7, 3, 2)]


def test_files_are_ranked_anew_without_gathering_all_counts(spark, tmp):
    rows = [report("f", 1, "1", thefts="9"), report("f", 2, "2", "Orla", thefts="7"), report("f", 3, "3", thefts="n/a", model="Tri")]
    correction = (1, "A1", MONTH, None, None, "Orla", "2001", "12", T0)
    ranked = jobs.rank_within_group(spark, write_tables(spark, tmp, rows, [correction]))
    assert "BroadcastHashJoin" not in plan(ranked)
    assert sorted(tuple(r) for r in ranked.collect()) == [("f", 1, 9, 1, 2, True), ("f", 2, 12, 2, 1, True), ("f", 3, None, 3, None, None)]


def test_matched_text_may_have_any_column_name(spark):
    texts = spark.createDataFrame([("Kumo Swift",), ("Orla",)], "_text string")
    lookup = spark.createDataFrame([("Swift",)], "pattern string")
    for strategy in ("broadcast", "ngram", "distinct"):
        found = contains_join(texts, lookup, "_text", "pattern", strategy=strategy)
        assert [r.asDict() for r in found.collect()] == [{"_text": "Kumo Swift", "pattern": "Swift"}]


def test_lines_get_one_brand_from_a_large_lookup(spark, tmp):
    folder = write_tables(spark, tmp, [report("f", 1), report("f", 2, model="Orla"), report("f", 3, model="Tri")],
                          brands=[("Orla", "Noumark")], patterns=many_patterns(spark))
    got = sorted(tuple(r)[1:] for r in jobs.single_brand_attribution(spark, folder).collect())
    assert got == [(1, "Kumo Swift", 5, "Zedo", "Upland", "pattern"), (2, "Orla", 5, "Orla", "Noumark", "brand"), (3, "Tri", 5, None, None, None)]


def test_statistics_count_every_theft_once_with_a_large_lookup(spark, tmp):
    folder = write_tables(spark, tmp, [report("f", 1), report("f", 2, model="Orla")], brands=[("Orla", "Noumark")], patterns=many_patterns(spark))
    table = storage.theft_statistics_table(spark, folder, os.path.join(tmp, "out"))
    by_origin = table.filter("period = 'all' and by_origin and not by_state").select("origin", "total_thefts", "agencies")
    assert sorted(tuple(r) for r in by_origin.collect()) == [("Noumark", 5, 1), ("Upland", 5, 1)]
    assert table.count() == 18


def test_file_summary_moves_no_texts(spark):
    rows = [report("f", 1), report("f", 1), report("f", 2, thefts="n/a"), ("f", 3, "A1", MONTH, T0, *[None] * 5)]
    summary = quality.report_file_summary(spark.createDataFrame(rows, SCHEMAS["theft_reports"]))
    assert "first(make_model" not in plan(summary)
    assert [tuple(r)[4:] for r in summary.collect()] == [(3, 1, 1, 5, True)]


def test_anomalies_need_no_join(spark):
    rows = [report(f"f{i}", 1, thefts=n) for i, n in enumerate(["10", "11", "12", "13", "14", "15", "900"])]
    flags = insights.count_anomaly_flags(spark.createDataFrame(rows, SCHEMAS["theft_reports"]))
    assert "Join" not in plan(flags)
    assert [(r.source_file, r.history_lines, r.median_count, r.direction) for r in flags.collect()] == [("f6", 7, 13, "high")]


def test_nightly_job_matches_brands_once_with_each_text(spark, tmp):
    folder = write_tables(spark, tmp, [report("f", 1), report("f", 2), report("f", 3, model="Orla"), report("f", 4, model=None)],
                          [(1, "A1", MONTH, None, None, "Kumo Swift", " 2001", "12", T0), (2, "A1", MONTH, None, None, "Orla", "2001", "3", T0)],
                          [("Kumo", "Eastland"), ("Kumo", "Eastland"), ("Swift", None)])
    out = os.path.join(tmp, "out")
    found = storage.theft_report_etl(spark, folder, out)
    assert sorted((r.line_no, r.thefts, r.car_brand) for r in found.collect()) == [(1, 12, "Kumo"), (1, 12, "Swift"), (2, 12, "Kumo"), (2, 12, "Swift")]
    stored = {name: spark.read.parquet(os.path.join(out, name)).collect() for name in ("text_brands", "unmatched", "update_audit")}
    assert sorted((r.make_model, r.car_brand) for r in stored["text_brands"]) == [("Kumo Swift", "Kumo"), ("Kumo Swift", "Swift")]
    assert sorted(r.line_no for r in stored["unmatched"]) == [3, 4]
    assert sorted(tuple(r) for r in stored["update_audit"]) == [(1, "changed"), (2, "no_target")]


def test_current_rows_are_sorted_once(spark):
    later = T0 + dt.timedelta(days=1)
    rows = spark.createDataFrame([report("f", 1), report("f", 2), report("f", 1, thefts="7", at=later), report("f", 1, thefts="7", at=later)], SCHEMAS["theft_reports"])
    current = current_rows(rows, REPORT_FIELDS)
    assert "SortMergeJoin" not in plan(current)
    assert [(r.line_no, r.thefts) for r in current.collect()] == [(1, "7")]


def test_coverage_resolves_deliveries_once(spark):
    rows = [report("f", 1), report("f", 2), report("f", 3, state="Sundale"), report("g", 1, agency="A2", state=None)]
    coverage = quality.agency_reporting_coverage(current_rows(spark.createDataFrame(rows, SCHEMAS["theft_reports"]), REPORT_FIELDS))
    assert "loaded_at" not in plan(coverage)
    assert {tuple(r) for r in coverage.collect()} == {("arden", MONTH, 1, 1, 3), (None, MONTH, 1, 1, 1)}


def test_only_files_delivered_again_are_shuffled(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [report("f", 1), report("f", 2), report("f", 1, at=later), report("f", 2, thefts="7", at=later), report("g", 1)]
    changes = quality.redelivery_changes(spark.createDataFrame(rows, SCHEMAS["theft_reports"]))
    assert "BroadcastHashJoin" in plan(changes)
    assert [tuple(r) for r in changes.collect()] == [("f", 2, T0.replace(tzinfo=None), later.replace(tzinfo=None), "5", "7")]
