"""End to end over small invented CSV exports, written by the test with CR line endings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablefuse.plans import facts, reports
from tablefuse.sources.files import read_csv

# Invented export, brand list and corrections sheet; lines end in a bare CR
# (the facts and brands) or CR CR LF (the updates), as the original files do.
FACTS = "\r".join([
    "State,Rank,Make/Model,Model Year,Thefts",
    'North,1,Kumo Swift,2001," 1,200 "',
    "North,2,Arden Hauler (Long),2004, 700 ",
    "North,2,Zed Mono,2004, 700 ",
    "South,1,Arden Hauler (Long),2004, 90 ",
    "South,2,Kumo Swift,2001, 40 ",
    "South,3,Kumo Ardent,2010, 5 ",
    "South,4,kumo lite,2011, 3 ",
    ",,,,",
])
BRANDS = "\r".join(["Car Brand,Country of Origin", "Arden,Westland", "Kumo,Eastland", "Orla,Midland"])
UPDATES = "\r\r\n".join([
    "State,Rank,Make/Model,Model Year,Thefts",
    "South,2,Kumo Swift,2001,400",
    "South,1,Arden Hauler (Long),2004,",
    "North,2,Arden Hauler (Long),2004,700",
    "North,2,Zed Mono,2004,1",
    "East,1,Orla Uno,2020,9",
])
MONTH = dt.date(2015, 1, 1)
LOADED = dt.datetime(2015, 2, 3, 4, 5, 6)


@pytest.fixture()
def tables(spark, tmp):
    paths = {}
    for name, text in [("facts", FACTS), ("brands", BRANDS), ("updates", UPDATES)]:
        path = os.path.join(tmp, f"{name}.csv")
        with open(path, "w", newline="") as fh:
            fh.write(text)
        paths[name] = path
    raw = read_csv(spark, paths["facts"])
    reports_df = raw.select(
        F.lit("facts.csv").alias("source_file"),
        (F.monotonically_increasing_id() + 2).cast("int").alias("line_no"),
        F.col("State").alias("agency"), F.lit(MONTH).alias("report_month"),
        F.lit(LOADED).alias("loaded_at"), F.col("State").alias("state"), F.col("Rank").alias("rank"),
        F.col("Make/Model").alias("make_model"), F.col("Model Year").alias("model_year"),
        F.col("Thefts").alias("thefts"))
    brands = read_csv(spark, paths["brands"]).toDF("car_brand", "country_of_origin")
    upd_raw = read_csv(spark, paths["updates"])
    updates = upd_raw.select(
        (F.monotonically_increasing_id() + 1).alias("update_id"), F.col("State").alias("agency"),
        F.lit(MONTH).alias("report_month"), F.col("State").alias("state"), F.col("Rank").alias("rank"),
        F.col("Make/Model").alias("make_model"), F.col("Model Year").alias("model_year"),
        F.col("Thefts").alias("thefts"), F.lit(LOADED).alias("submitted_at"))
    return reports_df.cache(), brands.cache(), updates.cache()


def test_scanned_rows(tables):
    reports_df, brands, updates = tables
    assert (reports_df.count(), brands.count(), updates.count()) == (8, 3, 5)


def test_enriched_and_corrected_rows(tables):
    reports_df, brands, updates = tables
    enriched = facts.enriched_facts(reports_df, brands)
    corrected = facts.corrected_facts(reports_df, brands, updates)
    assert enriched.count() == 6 and corrected.count() == 6
    ardent = enriched.filter(F.col("make_model") == "Kumo Ardent").select("car_brand").collect()
    assert sorted(r.car_brand for r in ardent) == ["Arden", "Kumo"]
    missed = facts.unmatched_facts(reports_df, brands).select("make_model").collect()
    assert sorted(r.make_model for r in missed) == ["Zed Mono", "kumo lite"]


def test_compat_and_default_reports(tables):
    reports_df, brands, updates = tables
    compat = reports.origin_report_compat(reports_df, brands).collect()
    assert [(r["Origin"], r["sum(Thefts)"]) for r in compat] == [("Westland", 795.0), ("Eastland", 45.0)]
    default = reports.origin_report(facts.corrected_facts(reports_df, brands, updates)).collect()
    assert [(r.origin, r.total_thefts) for r in default] == [("Eastland", 1605), ("Westland", 795)]


def test_share_by_brand(tables):
    reports_df, brands, updates = tables
    shares = reports.share_by_brand(facts.corrected_facts(reports_df, brands, updates)).collect()
    assert {r.car_brand: round(r.share_pct, 3) for r in shares} == {"Kumo": 66.875, "Arden": 33.125}
    assert abs(sum(r.share_pct for r in shares) - 100.0) < 1e-9
