"""Jobs that store their results: exports, external tables, partitioned facts, loads.

Every writer states how it treats earlier output (replace the folder, or
replace only the partitions it rewrites), so rerunning a job after a stop
leaves the same content.  Jobs return the stored result read back through
its schema, which is what a downstream reader will see.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.plans import corrections, facts, history, models, quality, reports, revisions, summaries
from tablefuse.sources.export_lines import agency_and_month, ingest_lines
from tablefuse.sources.files import (by_partition, read_csv, register_external_table, write_partitioned,
                                     write_single_csv)
from tablefuse.sources.tables import SCHEMAS, Tables
from tablefuse.sources.workspace import ensure_checkpoint_dir, path_exists, work_dir

REPORT_CSV_SCHEMA = T.StructType([T.StructField("origin", T.StringType()),
                                  T.StructField("total_thefts", T.LongType())])

FACT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("agency", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("make_model", T.StringType()), T.StructField("model_year", T.IntegerType()),
    T.StructField("thefts", T.LongType()), T.StructField("car_brand", T.StringType()),
    T.StructField("country_of_origin", T.StringType()),
    T.StructField("report_month", T.DateType()),
])
FACT_COLUMNS = facts.ENRICHED_COLUMNS

LINE_ROW_COLUMNS = ["source_file", "line_no", "received_at", "state", "rank", "make_model",
                    "model_year", "thefts"]


# CSV export


def export_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the origin report as one headed CSV file at ``path`` and read it back."""
    write_single_csv(report.select("origin", "total_thefts"), path)
    return read_csv(report.sparkSession, path, REPORT_CSV_SCHEMA)


def report_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-five origin report written as one CSV file, returned as read back."""
    t = Tables(spark, data_dir)
    report = reports.origin_report(facts.corrected_facts(t.theft_reports, t.brand_origins,
                                                         t.theft_updates))
    return export_report_csv(report, out_dir or work_dir(spark, "report_csv_export", fresh=True))


# Partitioned fact table


def write_fact_table(corrected: DataFrame, path: str) -> DataFrame:
    """Store corrected facts partitioned by report month; rewritten months are replaced."""
    write_partitioned(corrected.select(*FACT_COLUMNS), path, ["report_month"])
    return read_fact_table(corrected.sparkSession, path)


def replace_fact_table(corrected: DataFrame, path: str) -> DataFrame:
    """Store a full set of corrected facts; months that it no longer has disappear."""
    (by_partition(corrected.select(*FACT_COLUMNS), ["report_month"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("report_month").parquet(path))
    return read_fact_table(corrected.sparkSession, path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact table with its declared schema, columns in fact order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def partitioned_fact_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the corrected facts partitioned by report month and return them as read back."""
    t = Tables(spark, data_dir)
    corrected = facts.corrected_facts(t.theft_reports, t.brand_origins, t.theft_updates)
    return write_fact_table(corrected, out_dir or work_dir(spark, "partitioned_fact_write", fresh=True))


# External document table


def load_document_table(documents: DataFrame, location: str, name: str) -> DataFrame:
    """Write ``documents`` as ORC folders per load_batch and declare the external table over them."""
    spark = documents.sparkSession
    schema = SCHEMAS["document_records"]
    by_partition(documents.select(*schema.names), ["load_batch"]).write.mode("overwrite").partitionBy("load_batch").orc(location)
    return register_external_table(spark, name, schema, ["load_batch"], location)


def document_table_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Declare, fill and read back the external document table."""
    location = location or work_dir(spark, "document_table_load", fresh=True)
    name = "document_records_" + uuid.uuid4().hex[:12]
    return load_document_table(Tables(spark, data_dir).document_records, location, name)


def document_partition_read(spark: SparkSession, data_dir: str, batch: int = 1,
                            location: str | None = None) -> DataFrame:
    """Rows of one load batch; only the files of its partition are opened.

    ``location`` names a stored document table, which is read as it is.
    Without it the table is first stored in a folder of its own.
    """
    if location is None:
        return document_table_load(spark, data_dir).filter(F.col("load_batch") == batch)
    schema = SCHEMAS["document_records"]
    return spark.read.schema(schema).orc(location).select(*schema.names).filter(F.col("load_batch") == batch)


# Raw export lines


def ingest_report_lines(spark: SparkSession, data_dir: str,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Parse raw export lines; malformed lines are written to a quarantine folder."""
    rows, bad = ingest_lines(Tables(spark, data_dir).report_lines)
    bad.write.mode("overwrite").parquet(
        quarantine_dir or work_dir(spark, "ingest_report_lines", "quarantine", fresh=True))
    return rows.select(*LINE_ROW_COLUMNS)


def load_new_files(lines: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Load export files of ``lines`` that the store has not loaded yet; return the store.

    Each run appends a folder of its own to the store's rows and quarantine,
    and then one to its ledger, which lists the files loaded.  A run counts
    only once it is in the ledger: after a stop before that, readers ignore
    what it wrote, its files are still pending, and the next run loads them.
    So a file is in the store whole or not at all, earlier files stay when
    ``lines`` no longer holds them, and nothing is written when nothing is
    pending.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    run = f"run_id={run_id or uuid.uuid4().hex}"
    rows_dir, bad_dir, ledger_dir = (os.path.join(store, name, run) for name in ("rows", "quarantine", "ledger"))
    loaded = _ledger(spark, store).select("source_file")
    pending = (lines.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
               .join(loaded, "source_file", "left_anti")).checkpoint()
    if not pending.isEmpty():
        rows, bad = ingest_lines(lines.join(pending.select("source_file"), "source_file", "left_semi"))
        rows.write.mode("overwrite").parquet(rows_dir)
        bad.write.mode("overwrite").parquet(bad_dir)
        pending.write.mode("overwrite").parquet(ledger_dir)
    return read_line_store(spark, store)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    return _read_or_empty(spark, os.path.join(store, "ledger"),
                          "source_file string, received_at timestamp, run_id string")


LINE_STORE_SCHEMA = ("source_file string, line_no int, received_at timestamp, state string, "
                     "rank string, make_model string, model_year string, thefts string, run_id string")


def read_line_store(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all runs that the store's ledger lists."""
    rows = _read_or_empty(spark, os.path.join(store, "rows"), LINE_STORE_SCHEMA)
    return rows.join(_ledger(spark, store).select("run_id").distinct(), "run_id", "left_semi").select(*LINE_ROW_COLUMNS)


def incremental_report_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load every export file not yet in the report store and return the store's rows.

    Pass the same ``store`` on every run to load incrementally; without one,
    a fresh store is used, so the call loads everything that has arrived.
    """
    lines = Tables(spark, data_dir).report_lines
    return load_new_files(lines, store or work_dir(spark, "incremental_report_load", fresh=True))


# From raw exports to the report


ORIGIN_RANKING_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("origin", T.StringType()),
    T.StructField("total_thefts", T.LongType()), T.StructField("agencies", T.LongType()),
    T.StructField("months", T.LongType())])


def export_report_rows(rows: DataFrame) -> DataFrame:
    """Parsed export lines in the form of ``theft_reports``: the file name gives agency and month, the arrival is the delivery."""
    agency, month = agency_and_month("source_file")
    return (rows.withColumn("agency", agency).withColumn("report_month", month)
            .withColumnRenamed("received_at", "loaded_at").select(*SCHEMAS["theft_reports"].names))


def rank_export_origins(lines: DataFrame, brands: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines and rank the countries of origin by corrected thefts.

    Writes the malformed lines to ``quarantine`` and the ranking, as one headed
    CSV file, to ``report``; both replace earlier output.  Returns the report.
    """
    rows, bad = ingest_lines(lines)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    found = facts.enrich(facts.corrected_reports(export_report_rows(rows), updates), brands)
    totals = found.groupBy(F.col("country_of_origin").alias("origin")).agg(
        F.sum("thefts").alias("total_thefts"), F.countDistinct("agency").alias("agencies"),
        F.countDistinct("report_month").alias("months"))
    order = Window.orderBy(F.desc_nulls_last("total_thefts"), F.asc_nulls_last("origin"))  # a row for each country
    ranked = totals.withColumn("position", F.row_number().over(order)).orderBy("position")
    path = os.path.join(out_dir, "report")
    write_single_csv(ranked.select(*ORIGIN_RANKING_SCHEMA.names), path)
    return read_csv(lines.sparkSession, path, ORIGIN_RANKING_SCHEMA)


def exports_to_origin_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole way from raw CSV exports to the saved ranking of countries of origin."""
    t = Tables(spark, data_dir)
    return rank_export_origins(t.report_lines, t.brand_origins, t.theft_updates,
                               out_dir or work_dir(spark, "exports_to_origin_report", fresh=True))


def quarantine_report_rows(current: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table at ``path`` with every problem of the current rows; return it as read back."""
    quality.validate_report_rows(current).write.mode("overwrite").parquet(path)
    return current.sparkSession.read.schema("source_file string, line_no int, problem string, raw_value string").parquet(path)


def validate_report_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every problem found in current report rows, one row per line and problem, and return the table."""
    current = facts.current_reports(Tables(spark, data_dir).theft_reports)
    return quarantine_report_rows(current, out_dir or work_dir(spark, "validate_report_rows", fresh=True))


# The nightly job


def run_theft_report_etl(reports_df: DataFrame, brands: DataFrame, updates: DataFrame,
                         out_dir: str) -> DataFrame:
    """The whole nightly job; every output under ``out_dir`` is replaced on a rerun.

    Writes ``facts`` (enriched, corrected rows partitioned by report month),
    ``quarantine`` (current rows with an unparsable count or year, with the
    reason), ``unmatched`` (rows no brand matches), ``update_audit`` and
    ``origin_report`` (top five origins as one headed CSV file).

    The current rows are resolved once and written to ``current`` in the
    output folder; every other output reads that table.  A written table
    rather than a cache: it costs one write instead of several recomputations,
    does not pin the fact table in executor memory, and survives a lost
    executor.  Many rows share a vehicle text, so brands are matched once with
    each text and written to ``text_brands``.  The report is computed from the stored fact table, so it never
    re-runs the joins.  Returns the stored fact table.
    """
    spark = reports_df.sparkSession
    current_dir = os.path.join(out_dir, "current")
    facts.current_reports(reports_df).write.mode("overwrite").parquet(current_dir)
    current = spark.read.schema(SCHEMAS["theft_reports"]).parquet(current_dir)

    problems = quality.validate_report_rows(current, ["bad_count", "bad_year"])
    problems.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))

    matches = _stored(facts.enrich(current.select("make_model").distinct(), brands), os.path.join(out_dir, "text_brands"))
    enriched = facts.corrected_reports(current, updates).join(matches, "make_model").select(*FACT_COLUMNS)
    stored = replace_fact_table(enriched, os.path.join(out_dir, "facts"))

    current.join(matches, "make_model", "left_anti").select(*current.columns).write.mode("overwrite").parquet(
        os.path.join(out_dir, "unmatched"))
    corrections.update_audit(reports_df, brands, updates, current=current).write.mode(
        "overwrite").parquet(os.path.join(out_dir, "update_audit"))
    write_single_csv(reports.origin_report(stored), os.path.join(out_dir, "origin_report"))
    return read_fact_table(spark, os.path.join(out_dir, "facts"))


def theft_report_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the nightly job into ``out_dir`` (a fresh folder if not given); returns the stored facts."""
    t = Tables(spark, data_dir)
    return run_theft_report_etl(t.theft_reports, t.brand_origins, t.theft_updates,
                                out_dir or work_dir(spark, "theft_report_etl", fresh=True))


# Statistics, summaries and histories


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, replacing what it held, and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def theft_statistics_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One published table of thefts by state, period and origin with all subtotals, every theft counted once."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    corrected = facts.corrected_reports(facts.current_reports(t.theft_reports), t.theft_updates)
    rows = corrected.groupBy("report_month", "state", "agency", "make_model").agg(F.sum("thefts").alias("thefts")).checkpoint()
    attributed = models.with_single_brand(rows, t.brand_origins, t.model_patterns)
    return _stored(summaries.theft_statistics(attributed), out_dir or work_dir(spark, "theft_statistics_table", fresh=True))


def model_variety_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated number of models stolen in each state over spans of months, from a stored sketch for each state and month."""
    current = facts.current_reports(Tables(spark, data_dir).theft_reports)
    sketches = _stored(summaries.monthly_model_sketches(current), out_dir or work_dir(spark, "model_variety_by_period", fresh=True))
    return summaries.model_variety_by_period(sketches)


def report_line_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value that each report line ever had with the period over which it held, as a stored table."""
    t = Tables(spark, data_dir)
    return _stored(history.report_line_history(t.theft_reports, t.theft_updates), out_dir or work_dir(spark, "report_line_history", fresh=True))


def report_revision_log(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every monthly origin total that changed from one monthly run to the next, from a store that is brought up to date."""
    t, store = Tables(spark, data_dir), store or work_dir(spark, "report_revision_log", fresh=True)
    revisions.log_revisions(t.theft_reports, t.theft_updates, t.brand_origins, store)
    return revisions.read_revision_log(spark, store)
