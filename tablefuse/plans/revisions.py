"""A log of every published monthly figure that changed, kept up to date by monthly runs.

The store holds, for each finished update, the totals as of its last run
(``totals/until=<date>``) and the changes that it found (``log/until=<date>``).
An update is finished when its totals are written, so one that stopped halfway
counts for nothing and is simply made again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefuse.functions import utc_day, utc_midnight
from tablefuse.plans.facts import enrich
from tablefuse.plans.history import line_values
from tablefuse.sources.workspace import ensure_checkpoint_dir, path_exists

_TOTALS = "report_month date, origin string, total bigint"
_LOG = "run_at timestamp, report_month date, origin string, old_total bigint, new_total bigint"


def next_run(at: Column) -> Column:
    """The day (UTC) of the first monthly run after ``at``."""
    return F.add_months(F.trunc(utc_day(at), "month"), 1)


def _finished(spark: SparkSession, store: str) -> list[str]:
    """The finished updates, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store, "totals")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(n for n in names if path_exists(spark, os.path.join(store, "totals", n, "_SUCCESS")))


def read_revision_log(spark: SparkSession, store: str) -> DataFrame:
    """All changes that finished updates found."""
    paths = [os.path.join(store, "log", n) for n in _finished(spark, store)]
    return spark.read.schema(_LOG).parquet(*paths) if paths else spark.createDataFrame([], _LOG)


def _touched_months(reports: DataFrame, updates: DataFrame, since: dt.date | None) -> DataFrame:
    """Report months for which a file or a correction came after the last run."""
    arrived = reports.select("report_month", F.col("loaded_at").alias("at")).unionByName(updates.select("report_month", F.col("submitted_at").alias("at")))
    return (arrived if since is None else arrived.filter(F.col("at") >= utc_midnight(F.lit(since)))).select("report_month").distinct()


def _totals_by_run(values: DataFrame, brands: DataFrame, first: dt.date) -> DataFrame:
    """(report_month, origin, run, total, counted): what each run adds to a group's sum, the first one all that stands by then.

    A value that holds from one instant to another enters with the first run
    after the one and leaves with the first run after the other.
    """
    enters = F.greatest(next_run(F.col("since")), F.lit(first))
    spans = (values.select("report_month", "make_model", "thefts", enters.alias("enters"), next_run(F.col("until")).alias("leaves"))
             .filter("leaves is null or enters < leaves")
             .groupBy("report_month", "make_model", "enters", "leaves").agg(F.sum("thefts").alias("total"), F.count("thefts").alias("counted")))
    moves = F.explode(F.array(F.struct(F.col("enters").alias("run"), F.lit(1).alias("sign")), F.struct(F.col("leaves").alias("run"), F.lit(-1).alias("sign"))))
    by_text = (spans.select("report_month", "make_model", "total", "counted", moves.alias("move")).filter("move.run is not null")
               .groupBy("report_month", "make_model", F.col("move.run").alias("run"))
               .agg(F.sum(F.col("total") * F.col("move.sign")).alias("total"), F.sum(F.col("counted") * F.col("move.sign")).alias("counted")))
    return (enrich(by_text, brands).groupBy("report_month", F.col("country_of_origin").alias("origin"), "run")
            .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.sum("counted").alias("counted")))


def log_revisions(reports: DataFrame, updates: DataFrame, brands: DataFrame, store: str, until: dt.date | None = None) -> None:
    """Make all monthly runs since the last update, up to that of the day ``until``.

    Without ``until`` the last run is the first that knows all of ``reports`` and
    ``updates``; leave it out only if no more can arrive before that run.

    Only report months that new files or corrections touch are summed again.
    All pending runs are made at once: a value is added where it begins to
    count and taken off where it ceases to, and running sums give each total.
    """
    spark = reports.sparkSession
    ensure_checkpoint_dir(spark)
    if until is None:
        arrivals = reports.agg(next_run(F.max("loaded_at")).alias("until")).unionByName(updates.agg(next_run(F.max("submitted_at")).alias("until")))
        until = arrivals.agg(F.max("until")).first()[0]
    else:
        reports, updates = (rows.filter(F.col(at) < utc_midnight(F.lit(until))) for rows, at in ((reports, "loaded_at"), (updates, "submitted_at")))
    finished = _finished(spark, store)
    since = dt.date.fromisoformat(finished[-1].split("=")[1]) if finished else None
    if until is None or (since and until <= since):
        return
    old = spark.read.schema(_TOTALS).parquet(os.path.join(store, "totals", finished[-1])) if finished else spark.createDataFrame([], _TOTALS)
    first = (since.replace(day=28) + dt.timedelta(days=4)).replace(day=1) if since else dt.date(1000, 1, 1)
    months = _touched_months(reports, updates, since).checkpoint()

    touched = F.broadcast(months)  # a row for each calendar month at most
    changes = _totals_by_run(line_values(reports.join(touched, "report_month", "left_semi"), updates.join(touched, "report_month", "left_semi")), brands, first)
    # groups published before may have lost all their rows
    known = old.join(touched, "report_month", "left_semi")
    changes = changes.unionByName(known.select("report_month", "origin", F.lit(first).alias("run"), F.lit(0).alias("total"), F.lit(0).alias("counted")))
    group = Window.partitionBy("report_month", "origin").orderBy("run")
    sums = changes.groupBy("report_month", "origin", "run").agg(F.sum("total").alias("total"), F.sum("counted").alias("counted"))
    totals = sums.select("report_month", "origin", "run", F.when(F.sum("counted").over(group) > 0, F.sum("total").over(group)).alias("new_total")).checkpoint()

    published = known.select("report_month", F.col("origin").alias("_origin"), F.col("total").alias("published"))
    compared = totals.join(published.withColumnRenamed("report_month", "_month"), (F.col("report_month") == F.col("_month")) & F.col("origin").eqNullSafe(F.col("_origin")), "left")
    before = F.when(F.row_number().over(group) == 1, F.col("published")).otherwise(F.lag("new_total").over(group))
    log = compared.withColumn("old_total", before).filter(~F.col("old_total").eqNullSafe(F.col("new_total")))
    name = f"until={until.isoformat()}"
    log.select(utc_midnight(F.col("run")).alias("run_at"), "report_month", "origin", "old_total", "new_total").write.mode("overwrite").parquet(
        os.path.join(store, "log", name))
    latest = totals.groupBy("report_month", "origin").agg(F.max_by("new_total", "run").alias("total"))
    old.join(touched, "report_month", "left_anti").unionByName(latest).write.mode("overwrite").parquet(os.path.join(store, "totals", name))
