"""The vehicle-theft fact pipeline: current rows, corrections, brand enrichment.

Plan shape (for every job built on ``corrected_facts``):

1. ``current_reports``: grouped max of ``loaded_at`` per file, semi-joined
   back, repeats collapsed.  Filters and column pruning reach the Parquet scan.
2. ``corrected_reports``: per-key winning correction (partial aggregation),
   left outer join on (agency, report_month, make_model, year).
3. ``enrich``: broadcast nested-loop join with the brand lookup, whose size is
   checked first.  No shuffle of the facts: each task tests its own rows
   against every brand.

Corrections are applied before enrichment.  Their key does not involve the
brand, so the order gives the same rows and the correction join handles
each report line once instead of once per matching brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefuse.functions import parse_count, parse_year
from tablefuse.operators.deliveries import current_rows
from tablefuse.operators.match import contains_join, unmatched
from tablefuse.operators.merge import apply_updates, latest_per_key
from tablefuse.sources.tables import REPORT_FIELDS

CORRECTION_KEY = ["agency", "report_month", "make_model", "model_year"]

FACT_COLUMNS = ["source_file", "line_no", "agency", "report_month", "state", "make_model",
                "model_year", "thefts"]
ENRICHED_COLUMNS = FACT_COLUMNS + ["car_brand", "country_of_origin"]


def current_reports(reports: DataFrame) -> DataFrame:
    """Current copy of each report line (raw string fields, all columns)."""
    return current_rows(reports, REPORT_FIELDS)


def parsed(rows: DataFrame) -> DataFrame:
    """Report rows with ``thefts`` as BIGINT and ``model_year`` as INT, other fields as given."""
    return rows.withColumn("thefts", parse_count("thefts")).withColumn(
        "model_year", parse_year("model_year"))


def brand_lookup(brands: DataFrame) -> DataFrame:
    """Distinct brand rows with a non-empty name: identical lookup rows count once."""
    return (brands.filter(F.col("car_brand").isNotNull() & (F.length("car_brand") > 0))
            .select("car_brand", "country_of_origin").distinct())


def parsed_corrections(updates: DataFrame) -> DataFrame:
    """Corrections with a parsable count and year; ``thefts`` BIGINT, ``model_year`` INT."""
    return (updates.withColumn("thefts", parse_count("thefts"))
            .withColumn("model_year", parse_year("model_year"))
            .filter(F.col("thefts").isNotNull()))


def latest_corrections(updates: DataFrame) -> DataFrame:
    """The correction in force per (agency, report_month, make_model, model_year).

    Latest ``submitted_at`` wins, ties to the larger ``update_id``; rows
    without a parsable count or year never win.
    """
    valid = parsed_corrections(updates).filter(F.col("model_year").isNotNull())
    return latest_per_key(valid, CORRECTION_KEY, ["submitted_at", "update_id"],
                          ["update_id", "thefts", "submitted_at"])


def corrected_reports(current: DataFrame, updates: DataFrame, flag: str | None = None,
                      keep_original: str | None = None) -> DataFrame:
    """Parsed current rows with the winning correction's count overlaid."""
    return apply_updates(parsed(current), latest_corrections(updates), CORRECTION_KEY,
                         "thefts", "thefts", flag=flag, keep_original=keep_original)


def enrich(rows: DataFrame, brands: DataFrame, how: str = "inner",
           strategy: str = "auto") -> DataFrame:
    """Attach brand and origin to each row whose ``make_model`` contains the brand."""
    return contains_join(rows, brand_lookup(brands), "make_model", "car_brand", how, strategy)


def enriched_model_totals(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Thefts and rows per vehicle text, with each matching brand and its origin attached.

    Enough for totals by brand or origin: many rows share a vehicle text, so
    this tests each text once instead of every row.
    """
    totals = rows.groupBy("make_model").agg(F.sum("thefts").alias("thefts"), F.count("*").alias("rows"))
    return enrich(totals, brands)


def enriched_facts(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Current, parsed report rows paired with every matching brand; no corrections."""
    return enrich(parsed(current_reports(reports)), brands).select(*ENRICHED_COLUMNS)


def corrected_facts(reports: DataFrame, brands: DataFrame, updates: DataFrame,
                    keep_original: str | None = None) -> DataFrame:
    """``enriched_facts`` with the corrections sheet applied as an update-only merge."""
    rows = corrected_reports(current_reports(reports), updates, keep_original=keep_original)
    extra = [keep_original] if keep_original else []
    return enrich(rows, brands).select(*ENRICHED_COLUMNS, *extra)


def unmatched_facts(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Current rows that no brand matches (NULL ``make_model`` included), raw fields."""
    cur = current_reports(reports)
    out = unmatched(cur, brand_lookup(brands), "make_model", "car_brand")
    return out.select("source_file", "line_no", "agency", "report_month", "state", "make_model",
                      "model_year", "thefts")
