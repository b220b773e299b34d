"""Brands as the model-family lookup gave them when a line was delivered, and as it gives them now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.functions import strip_pad
from tablefuse.operators.match import text_pattern_pairs
from tablefuse.plans.models import distinct_texts
from tablefuse.sources.workspace import ensure_checkpoint_dir


def brand_attribution_at_delivery(current: DataFrame, patterns: DataFrame) -> DataFrame:
    """Each current line with the brand and country of its longest pattern then and now, and whether they differ.

    An as-of join: for each distinct vehicle text, the patterns in it are put
    in the order in which they were added, and only those that beat all earlier
    ones are kept.  A line then takes the last of its text's few steps that is
    not younger than its delivery.
    """
    ensure_checkpoint_dir(current.sparkSession)
    usable = (patterns.select(strip_pad("pattern").alias("pattern"), "pattern_id", "car_brand", "country_of_origin", "added_on")
              .filter(F.length("pattern") > 0))
    texts = distinct_texts(current).checkpoint()  # read for the texts' substrings and for their frequencies
    # of equally long patterns the one with the smaller id wins
    found = text_pattern_pairs(texts, "_text", usable, "pattern").select("_text", "added_on", F.struct(
        F.length("pattern").alias("length"), (-F.col("pattern_id")).alias("id"), "car_brand", "country_of_origin").alias("brand"))
    so_far = F.max("brand").over(Window.partitionBy("_text").orderBy(F.col("added_on").asc_nulls_last()))
    steps = (found.withColumn("best", so_far).filter(F.col("brand") == F.col("best"))
             .groupBy("_text").agg(F.collect_list(F.struct("added_on", "brand")).alias("steps")))
    known = F.filter("steps", lambda s: s["added_on"] <= F.col("loaded_at"))
    then, now = (F.array_max(F.transform(x, lambda s: s["brand"])) for x in (known, F.col("steps")))
    lines = current.join(steps, current["make_model"] == steps["_text"], "left").withColumn("then", then).withColumn("now", now)
    same = F.col("then.car_brand").eqNullSafe(F.col("now.car_brand")) & F.col("then.country_of_origin").eqNullSafe(F.col("now.country_of_origin"))
    return lines.select("source_file", "line_no", "make_model", F.col("then.car_brand").alias("brand_then"),
                        F.col("then.country_of_origin").alias("origin_then"), F.col("now.car_brand").alias("brand_now"),
                        F.col("now.country_of_origin").alias("origin_now"), (~same).alias("changed"))
