"""Load monitoring and data-quality checks on report rows and lookups.

These jobs explain what the enrichment would otherwise hide: malformed
fields, stale ranks, late and redelivered files, and lookup entries that
change join results.  Each is a single pass of filters and aggregations;
row-level problem lists are built as arrays and exploded, so a row is read
once however many problems it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.functions import (all_null, lenient_double, parse_count, parse_int,
                                 state_key, strip_pad)
from tablefuse.operators.match import contains_join, lookup_fits_broadcast
from tablefuse.operators.rank import rank_within
from tablefuse.sources.export_lines import agency_and_month
from tablefuse.sources.tables import REPORT_FIELDS
from tablefuse.sources.workspace import ensure_checkpoint_dir

_DIGITS = r"\A[0-9]+\z"
_WS = "[\\s\u00a0]"
MICROS_PER_DAY = 86_400_000_000
_DELIVERED_LINE = ["source_file", "loaded_at", "line_no"]
# Names of files delivered again that are sent to every task, at most.
MOST_SENT_FILES, MOST_SENT_CHARS = 100_000, 10_000_000


def clean_counts(reports: DataFrame) -> DataFrame:
    """Every non-empty report row with its count and year parsed; raw texts kept for audit."""
    return reports.filter(~all_null(*REPORT_FIELDS)).select(
        "source_file", "line_no", "loaded_at", "thefts",
        parse_count("thefts").alias("thefts_clean"), "model_year",
        parse_int("model_year").alias("year_clean"))


def lenient_numeric_cast(reports: DataFrame) -> DataFrame:
    """Every report row with the count read the way the legacy job's implicit cast reads it."""
    return reports.select("source_file", "line_no", "loaded_at", "thefts",
                          lenient_double("thefts").alias("thefts_double"))


def reference_projection(reports: DataFrame) -> DataFrame:
    """The legacy job's projection: model, year, count and state, renamed; rank dropped."""
    return reports.select(F.col("make_model").alias("Car_Model"), F.col("model_year").alias("Year"),
                          F.col("thefts").alias("Thefts"), F.col("state").alias("State"))


def enriched_row_count(reports: DataFrame, current: DataFrame, brands: DataFrame) -> DataFrame:
    """One row with the sizes of the raw, current, enriched and unmatched tables.

    Brands are matched once, with the distinct vehicle texts; a text carries
    its number of rows.  The parts' counts are added up in one aggregation.
    """
    texts = current.groupBy("make_model").agg(F.count("*").alias("rows"))
    matched = (contains_join(texts, brands, "make_model", "car_brand")
               .groupBy("make_model", "rows").agg(F.count("*").alias("brands")))
    none = F.lit(0).cast("bigint")

    def part(source: DataFrame, **counts: Column) -> DataFrame:
        return source.agg(*(F.coalesce(counts.get(c, none), none).alias(c) for c in ("raw", "current", "pairs", "matched")))

    parts = (part(reports, raw=F.count("*"))
             .unionAll(part(texts, current=F.sum("rows")))
             .unionAll(part(matched, pairs=F.sum(F.col("rows") * F.col("brands")), matched=F.sum("rows"))))
    return parts.agg(F.sum("raw").alias("report_rows"), F.sum("current").alias("current_rows"), F.sum("pairs").alias("enriched_rows"),
                     (F.sum("current") - F.sum("matched")).alias("unmatched_rows"))


def validate_report_rows(current: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """One row per current row and problem found; rows without problems are left out.

    ``only`` names the problems to look for, all if it is empty.
    """
    def problem(name: str, bad, field: str):
        return F.when(bad, F.struct(F.lit(name).alias("problem"), F.col(field).alias("raw_value")))

    missing = lambda c: F.coalesce(strip_pad(c) == F.lit(""), F.lit(True))
    not_digits = lambda s: F.coalesce(~s.rlike(_DIGITS), F.lit(True))
    rank_txt = strip_pad("rank")
    bad_rank = F.coalesce(~(rank_txt.rlike(_DIGITS) & (rank_txt.try_cast("decimal(38,0)") > 0)),
                          F.lit(True))
    checks = {
        "missing_state": (missing("state"), "state"),
        "missing_model": (missing("make_model"), "make_model"),
        "bad_year": (not_digits(strip_pad("model_year")), "model_year"),
        "bad_count": (not_digits(F.regexp_replace(strip_pad("thefts"), ",", "")), "thefts"),
        "bad_rank": (bad_rank, "rank"),
    }
    problems = F.array(*(problem(name, *check) for name, check in checks.items() if not only or name in only))
    return (current.select("source_file", "line_no",
                           F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
            .select("source_file", "line_no", "p.problem", "p.raw_value"))


def late_delivery_report(reports: DataFrame, days: int = 60) -> DataFrame:
    """Deliveries that arrived more than ``days`` after the end of their report month."""
    deliveries = deliveries_of(reports)
    return deliveries.filter(F.col("lag_days") > days).select(
        "source_file", "loaded_at", "agency", "report_month", "lag_days", "lines")


def lag_days(loaded_at: str = "loaded_at", report_month: str = "report_month"):
    """Whole days from the first UTC instant of the month after ``report_month`` to ``loaded_at``.

    Computed on epoch micros and epoch days, so the session time zone never matters.
    """
    month_end = F.unix_date(F.add_months(F.col(report_month), 1)).cast("bigint") * MICROS_PER_DAY
    return F.floor((F.unix_micros(F.col(loaded_at)) - month_end) / MICROS_PER_DAY).cast("int")


def deliveries_of(reports: DataFrame) -> DataFrame:
    """One row per delivery (source_file, loaded_at) with its agency, month, lag and line count."""
    return reports.groupBy("source_file", "loaded_at").agg(
        F.min("agency").alias("agency"), F.min("report_month").alias("report_month"),
        F.countDistinct("line_no").alias("lines")).withColumn("lag_days", lag_days())


def report_file_summary(reports: DataFrame) -> DataFrame:
    """Per delivery: lines, empty lines, unparsable counts, parsed total, and whether current."""
    # Rows equal in (source_file, loaded_at, line_no) are copies.  What the
    # texts tell is found before the shuffle, which then moves no texts.
    rows = reports.select(*_DELIVERED_LINE, "agency", "report_month", all_null(*REPORT_FIELDS).alias("empty"),
                          parse_count("thefts").alias("count")).dropDuplicates(_DELIVERED_LINE)
    empty, count = F.col("empty"), F.col("count")
    per = rows.groupBy("source_file", "loaded_at").agg(
        F.min("agency").alias("agency"), F.min("report_month").alias("report_month"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(empty).alias("empty_lines"),
        F.count_if(~empty & count.isNull()).alias("bad_counts"),
        F.sum(count).alias("total_thefts"))
    latest = F.max("loaded_at").over(Window.partitionBy("source_file"))
    return per.withColumn("is_current", F.col("loaded_at") == latest).select(
        "source_file", "loaded_at", "agency", "report_month", "lines", "empty_lines",
        "bad_counts", "total_thefts", "is_current")


def redelivery_changes(reports: DataFrame) -> DataFrame:
    """Lines that differ between a file's latest delivery and the one just before it.

    Deliveries are ranked per file on the small distinct-delivery table; only
    rows of the two compared deliveries are read into the full outer join on
    (source_file, line_no).  Most files are delivered once: if the others are
    few, their names go to every task, and all other rows stay out of the
    shuffles.  Fields compare NULL-safely; a line on one side
    only is reported with the other side's values, its delivery time
    included, NULL.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    deliveries = reports.select("source_file", "loaded_at").distinct()
    w = Window.partitionBy("source_file").orderBy(F.col("loaded_at").desc())
    ranked = deliveries.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    pairs = ranked.groupBy("source_file").agg(
        F.max(F.when(F.col("_r") == 2, F.col("loaded_at"))).alias("old_loaded_at"),
        F.max(F.when(F.col("_r") == 1, F.col("loaded_at"))).alias("new_loaded_at"),
    ).filter(F.col("old_loaded_at").isNotNull()).checkpoint()
    few = lookup_fits_broadcast(pairs, MOST_SENT_FILES, MOST_SENT_CHARS)

    def side(time_col: str, prefix: str) -> DataFrame:
        wanted = pairs.select("source_file", F.col(time_col).alias("loaded_at"))
        s = reports.join(F.broadcast(wanted) if few else wanted,
                         ["source_file", "loaded_at"], "left_semi").dropDuplicates(_DELIVERED_LINE)
        return s.select("source_file", "line_no", F.col("loaded_at").alias(prefix + "loaded_at"),
                        *[F.col(f).alias(prefix + f) for f in REPORT_FIELDS])

    old, new = side("old_loaded_at", "o_"), side("new_loaded_at", "n_")
    both = old.join(new, ["source_file", "line_no"], "full")
    same = F.lit(True)
    for f in REPORT_FIELDS:
        same = same & F.col("o_" + f).eqNullSafe(F.col("n_" + f))
    one_side = F.col("o_loaded_at").isNull() | F.col("n_loaded_at").isNull()
    return both.filter(one_side | ~same).select(
        "source_file", "line_no", F.col("o_loaded_at").alias("old_loaded_at"),
        F.col("n_loaded_at").alias("new_loaded_at"),
        F.col("o_thefts").alias("old_thefts"), F.col("n_thefts").alias("new_thefts"))


def rank_consistency_check(current: DataFrame) -> DataFrame:
    """Lines whose supplied rank is not the dense rank of their count within the file."""
    rows = current.select("source_file", "line_no", parse_count("thefts").alias("count"),
                          parse_int("rank").alias("given_rank"))
    ranked = rank_within(rows, ["source_file"], "count", "expected_rank")
    bad = F.col("count").isNotNull() & (
        F.col("given_rank").isNull() | (F.col("given_rank") != F.col("expected_rank")))
    return ranked.filter(bad).select("source_file", "line_no", "count", "given_rank",
                                     F.col("expected_rank").cast("int"))


def state_spelling_variants(reports: DataFrame) -> DataFrame:
    """Each raw state text with its row count and the number of spellings of its key."""
    per_text = (reports.filter(F.col("state").isNotNull()).groupBy("state")
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("state_key", state_key("state", empty_as_null=False)))
    variants = F.count(F.lit(1)).over(Window.partitionBy("state_key"))
    return per_text.select("state", "state_key", "rows", variants.alias("variants"))


def agency_reporting_coverage(current: DataFrame) -> DataFrame:
    """Agencies, files and lines per (state, report month), each agency placed in its usual state.

    An agency's state is the most frequent normalised state among its rows
    (ties to the smallest), computed on (agency, state) counts, so the window
    sees one row per spelling, never the raw rows.  Rows are first counted per
    file and state, which leaves a handful of rows per file; these are kept,
    since both the states and the report are made from them.
    """
    ensure_checkpoint_dir(current.sparkSession)
    per_file = current.groupBy("agency", "report_month", "source_file", state_key("state", empty_as_null=False).alias("_sk")).agg(
        F.count(F.lit(1)).alias("_lines")).checkpoint()
    votes = per_file.filter(F.col("_sk").isNotNull()).groupBy("agency", "_sk").agg(F.sum("_lines").alias("_n"))
    w = Window.partitionBy("agency").orderBy(F.col("_n").desc(), F.col("_sk").asc())
    home = (votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("agency", F.col("_sk").alias("state_key")))
    placed = per_file.drop("_sk").join(home, "agency", "left")
    return placed.groupBy("state_key", "report_month").agg(
        F.countDistinct("agency").alias("agencies"),
        F.countDistinct("source_file").alias("files"),
        F.sum("_lines").alias("lines"))


def _count_over(df: DataFrame, keys: list[str], out: str, distinct: str | None = None) -> DataFrame:
    """Per NULL-safe group of ``keys``: row count, or distinct non-NULL ``distinct`` values."""
    agg = F.countDistinct(distinct) if distinct else F.count(F.lit(1))
    counts = df.groupBy(*keys).agg(agg.alias(out)).select(
        *[F.col(k).alias("_g_" + k) for k in keys], out)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_g_" + k))
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "left").select(*df.columns, out)


def brand_lookup_check(brands: DataFrame, strategy: str = "auto") -> DataFrame:
    """Problems in the brand lookup that change join results, one row per row and problem.

    Repeats and conflicts are counted with grouped aggregations joined back
    on NULL-safe keys, so a brand listed many times never gathers its rows
    into one set.
    """
    ws_trim = F.regexp_replace(F.col("car_brand"), f"\\A{_WS}+|{_WS}+\\z", "")
    rows = brands.select("car_brand", "country_of_origin")
    flagged = _count_over(_count_over(rows, ["car_brand", "country_of_origin"], "_copies"),
                          ["car_brand"], "_countries", distinct="country_of_origin")
    conflict = F.col("car_brand").isNotNull() & (
        (F.col("country_of_origin").isNull() & (F.col("_countries") >= 1))
        | (F.col("country_of_origin").isNotNull() & (F.col("_countries") >= 2)))
    checks = [
        ("null_brand", F.col("car_brand").isNull()),
        ("blank_brand", ws_trim == F.lit("")),
        ("padded", ws_trim != F.col("car_brand")),
        ("null_origin", F.col("country_of_origin").isNull()),
        ("repeated", F.col("_copies") > 1),
        ("conflict", conflict),
    ]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    simple = flagged.select("car_brand", "country_of_origin",
                            F.explode(F.filter(arr, lambda p: p.isNotNull())).alias("problem"),
                            F.lit(None).cast("string").alias("other"))
    names = (brands.filter(F.col("car_brand").isNotNull() & (F.length("car_brand") > 0))
             .select(F.col("car_brand").alias("other")).distinct())
    inside = contains_join(rows, names, "car_brand", "other", strategy=strategy)
    contains_other = inside.filter(F.col("other") != F.col("car_brand")).select(
        "car_brand", "country_of_origin", F.lit("contains_other").alias("problem"), "other")
    return simple.unionByName(contains_other)


def pattern_lookup_check(patterns: DataFrame) -> DataFrame:
    """Null, blank, padded, short, repeated, conflicting and origin-less model patterns."""
    p = F.col("pattern")
    ws_trim = F.regexp_replace(p, f"\\A{_WS}+|{_WS}+\\z", "")
    rows = patterns.select("pattern_id", "pattern", "car_brand", "country_of_origin")
    flagged = _count_over(_count_over(rows, ["pattern", "car_brand"], "_ids", distinct="pattern_id"),
                          ["pattern"], "_brands", distinct="car_brand")
    checks = [
        ("null_pattern", p.isNull()),
        ("blank_pattern", ws_trim == F.lit("")),
        ("padded", ws_trim != p),
        ("short_pattern", (ws_trim != F.lit("")) & (F.length(p) < 4)),
        ("repeated", p.isNotNull() & (F.col("_ids") > 1)),
        ("conflict", p.isNotNull() & (F.col("_brands") > 1)),
        ("null_origin", F.col("country_of_origin").isNull()),
    ]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return flagged.select("pattern_id", "pattern",
                          F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("problem"))


def missing_report_periods(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Unbroken runs of months for which an agency sent no export, up to the latest month that any agency reported.

    An agency has reported a month if ``reports`` has any row of it or
    ``lines`` any line of a file named for it.
    """
    agency, month = agency_and_month("source_file")
    named = lines.select("source_file").distinct().select(agency.alias("agency"), month.alias("month")).dropna()
    sent = reports.select("agency", F.trunc("report_month", "month").alias("month")).unionByName(named).distinct()
    latest = sent.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("agency").orderBy("month"))
    gaps = (sent.withColumn("latest", latest)
            .select("agency", "latest", F.add_months("month", 1).alias("gap_start"),
                    F.add_months(F.coalesce(following, F.add_months("latest", 1)), -1).alias("gap_end"))
            .filter("gap_start <= gap_end"))
    return gaps.select("agency", "gap_start", "gap_end", (F.months_between("gap_end", "gap_start") + 1).cast("int").alias("months"),
                       (F.col("gap_end") == F.col("latest")).alias("is_open"))
