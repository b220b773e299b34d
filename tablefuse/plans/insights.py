"""Forecasts, anomaly flags and origin suggestions built on the corrected facts.

All three aggregate first and model afterwards, on aggregated series or on
distinct texts, so their cost grows with the number of origins, months,
(agency, model) histories and distinct vehicle texts, not with raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablefuse.functions import model_key, parse_count

# Iglewicz-Hoaglin modified z-score: 0.6745 * (x - median) / MAD, flagged above 3.5.
MAD_SCALE = 0.6745
Z_LIMIT = 3.5


def theft_count_forecast(monthly: DataFrame, window_months: int = 24) -> DataFrame:
    """Next month's thefts per origin: linear trend times a calendar-month factor.

    ``monthly`` is ``monthly_origin_totals``.  Per origin, the last
    ``window_months`` months are fitted with least squares; the seasonal factor
    is the mean ratio of actual to fitted value for the forecast's calendar
    month over the whole history.  The last known month is forecast in the same
    way from the months before it; the error of that is reported beside the
    error of repeating the month before it.
    """
    t, target = F.col("t"), F.col("target")
    series = (monthly.filter(F.col("total_thefts").isNotNull())
              .select("origin", F.col("total_thefts").cast("double").alias("y"),
                      (F.year("report_month") * 12 + F.month("report_month") - 1).cast("int").alias("t"))
              .withColumn("t_last", F.max("t").over(Window.partitionBy("origin"))))
    known = series.withColumn("target", F.explode(F.array(F.col("t_last") + 1, F.col("t_last")))).filter(t < target)

    each = Window.partitionBy("origin", "target")
    recent = F.when(t >= target - window_months, F.col("y"))
    fitted = known.select("*", F.regr_slope(recent, t).over(each).alias("slope"), F.regr_intercept(recent, t).over(each).alias("intercept"),
                          F.avg(recent).over(each).alias("mean"), F.count(recent).over(each).alias("months_used"))

    def trend(month: Column) -> Column:
        return F.greatest(F.coalesce(F.col("intercept") + F.col("slope") * month, F.col("mean")), F.lit(0.0))

    season = F.avg(F.when(t % 12 == target % 12, F.col("y") / F.nullif(trend(t), F.lit(0.0))))
    forecasts = fitted.groupBy("origin", "t_last", "target").agg(
        (F.max(trend(target)) * F.coalesce(season, F.lit(1.0))).alias("forecast"), F.max_by("y", "t").alias("last"),
        F.max("slope").alias("slope"), F.max("months_used").alias("months_used"))

    def of_next(value: str) -> Column:
        return F.max(F.when(target > F.col("t_last"), F.col(value)))

    def of_last(value: str) -> Column:
        return F.max(F.when(target == F.col("t_last"), F.col(value)))

    def error(forecast: Column) -> Column:
        return F.round(F.abs(forecast - of_next("last")) / F.nullif(of_next("last"), F.lit(0.0)) * 100.0, 2)

    def month_of(index: Column) -> Column:
        return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))

    return forecasts.groupBy("origin").agg(
        month_of(F.max("t_last")).alias("last_month"), month_of(F.max("t_last") + 1).alias("forecast_month"),
        F.round(of_next("forecast"), 1).alias("forecast_thefts"), of_next("last").alias("naive_forecast"),
        of_next("slope").alias("trend_per_month"), of_next("months_used").alias("months_used"),
        error(of_last("forecast")).alias("backtest_ape_pct"), error(of_last("last")).alias("naive_backtest_ape_pct"))


def _with_median(rows: DataFrame, pair: WindowSpec, value: str, out: str) -> DataFrame:
    """Add the (lower) median of ``value`` over ``pair``, whose rows number ``history_lines``."""
    middle = F.col("_place") == F.ceil(F.col("history_lines") / 2)
    return (rows.withColumn("_place", F.row_number().over(pair.orderBy(value)))
            .withColumn(out, F.max(F.when(middle, F.col(value))).over(pair)).drop("_place"))


def count_anomaly_flags(current: DataFrame, min_history: int = 6) -> DataFrame:
    """Report lines whose count is far from the history of the same agency and model.

    History is every current line of the (agency, normalised model) pair.
    Counts of a top-N list are heavily right-skewed, so the test runs on
    log(1 + count): the modified z-score 0.6745 * (x - median) / MAD, flagged
    above 3.5 when the pair has at least ``min_history`` counted lines.  A
    zero MAD falls back to the scaled mean absolute deviation.  There are
    very many pairs with a few lines a month each, so the lines are shuffled
    once by pair and all statistics are exact windows over it; a pair too
    long for memory spills to disk.
    """
    pair = Window.partitionBy("agency", "model_key")
    rows = current.select("source_file", "line_no", "agency", "report_month",
                          model_key("make_model").alias("model_key"),
                          parse_count("thefts").alias("count")).dropna(subset=["agency", "model_key", "count"])
    known = _with_median(rows.withColumn("history_lines", F.count(F.lit(1)).over(pair)), pair, "count", "median_count")
    known = (known.withColumn("_x", F.log1p(F.col("count").cast("double")))
             .withColumn("_med_x", F.log1p(F.col("median_count").cast("double")))
             .withColumn("_dev", F.abs(F.col("_x") - F.col("_med_x"))))
    scored = _with_median(known, pair, "_dev", "mad_log").withColumn("_mean_dev", F.avg("_dev").over(pair))
    spread = F.when(F.col("mad_log") > 0, F.col("mad_log")).otherwise(
        F.col("_mean_dev") * 1.2533 * MAD_SCALE)
    z = F.when(spread > 0, MAD_SCALE * (F.col("_x") - F.col("_med_x")) / spread)
    flagged = scored.withColumn("robust_z", z).filter(
        (F.col("history_lines") >= min_history) & (F.abs(F.col("robust_z")) > Z_LIMIT))
    return flagged.select(
        "source_file", "line_no", "agency", "report_month", "model_key", "count",
        "history_lines", "median_count", F.round("mad_log", 4).alias("mad_log"),
        F.round("robust_z", 3).alias("robust_z"),
        F.when(F.col("robust_z") > 0, "high").otherwise("low").alias("direction"))


def _words(text: str):
    """Distinct lower-case word tokens of a text."""
    norm = F.lower(F.col(text))
    return F.array_distinct(F.filter(F.split(norm, "[^\\p{L}\\p{N}]+"), lambda w: F.length(w) > 0))


def _word_votes(docs: DataFrame, texts: DataFrame, min_docs: int) -> DataFrame:
    """Naive Bayes over informative words: best origin and posterior per text."""
    distinct_docs = docs.distinct()
    feats = distinct_docs.select("origin", F.explode(_words("text")).alias("tok"))
    counts = feats.groupBy("tok", "origin").agg(F.count(F.lit(1)).alias("c"))
    wt = Window.partitionBy("tok")
    informative = (counts.withColumn("_docs", F.sum("c").over(wt))
                   .withColumn("_top", F.max("c").over(wt))
                   .filter((F.col("_docs") >= min_docs) & (F.col("_top") >= 0.9 * F.col("_docs"))
                           & ~F.col("tok").rlike("\\A[0-9]+\\z"))
                   .select("tok").distinct())
    vocab = counts.select("tok").distinct().count()
    per_origin = feats.groupBy("origin").agg(F.count(F.lit(1)).alias("n_feat")).join(
        distinct_docs.groupBy("origin").agg(F.count(F.lit(1)).alias("n_docs")), "origin")
    priors = per_origin.select(
        "origin",
        (F.log(F.col("n_docs")) - F.log(F.sum("n_docs").over(Window.partitionBy()))).alias("log_prior"),
        F.log(F.col("n_feat") + F.lit(vocab)).alias("log_norm"))
    toks = texts.withColumn("toks", _words("text")).withColumn("n_tok", F.size("toks"))
    hits = (toks.select("text", "n_tok", F.explode("toks").alias("tok"))
            .join(informative, "tok", "left_semi")
            .join(counts, "tok")
            .groupBy("text", "n_tok", "origin").agg(F.sum(F.log(F.col("c") + 1)).alias("s")))
    scored = hits.join(priors, "origin").withColumn(
        "score", F.col("log_prior") + F.col("s") - F.col("n_tok") * F.col("log_norm"))
    w = Window.partitionBy("text")
    nb_best = (scored.withColumn("p", F.exp(F.col("score") - F.max("score").over(w)))
               .withColumn("confidence", F.col("p") / F.sum("p").over(w))
               .withColumn("_r", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("origin"))))
               .filter(F.col("_r") == 1)
               .select("text", F.col("origin").alias("w_origin"), F.col("confidence").alias("w_conf")))

    return nb_best


def origin_guess(matched: DataFrame, unmatched_rows: DataFrame,
                 min_confidence: float = 0.8, min_docs: int = 3,
                 use_words: bool = False) -> DataFrame:
    """Suggest a country of origin for rows no brand matched, learned from matched rows.

    Two steps, per distinct unmatched text (then joined back to the rows):

    1. ``same_model``: the text's normal form (trimmed, spaces collapsed,
       lower-cased) equals that of matched texts, as with case or spacing
       variants of a known brand; the suggestion is their most frequent
       origin, ``confidence`` its share of those matched rows.
    2. ``words`` (when ``use_words``): multinomial naive Bayes over lower-case words, trained on
       distinct (text, origin) pairs so that a text repeated on millions of
       rows counts once.  Only informative words vote: seen in at least
       ``min_docs`` texts, at least 90% of them of one origin, and not a
       bare number; generic words such as body styles or engine sizes
       carry no origin.  A text is scored against the origins that share
       such a word with it; ``confidence`` is the posterior normalised over
       them.

    Suggestions below ``min_confidence`` are withheld (NULL): when a brand is
    genuinely missing, its model words are usually unseen too, and no
    suggestion is better than a confident-looking guess.  The word step is
    off by default because model families rarely span brands; turn it on
    for catalogues where they do.
    """
    docs = (matched.select(F.col("make_model").alias("text"), F.col("country_of_origin").alias("origin"))
            .filter(F.col("text").isNotNull() & F.col("origin").isNotNull()))
    texts = (unmatched_rows.select(F.col("make_model").alias("text"))
             .filter(F.col("text").isNotNull()).distinct()
             .withColumn("_key", model_key("text")))

    # Step 1: same normal form as matched rows.
    by_key = (docs.withColumn("_key", model_key("text")).filter(F.col("_key").isNotNull())
              .groupBy("_key", "origin").agg(F.count(F.lit(1)).alias("n")))
    wk = Window.partitionBy("_key")
    key_best = (by_key.withColumn("confidence", F.col("n") / F.sum("n").over(wk))
                .withColumn("_r", F.row_number().over(wk.orderBy(F.col("n").desc(), F.col("origin"))))
                .filter(F.col("_r") == 1).select("_key", F.col("origin").alias("k_origin"),
                                                  F.col("confidence").alias("k_conf")))

    # Step 2: naive Bayes over words.
    if use_words:
        nb_best = _word_votes(docs, texts, min_docs)
    else:
        nb_best = texts.sparkSession.createDataFrame(
            [], "text string, w_origin string, w_conf double")
    guesses = (texts.join(key_best, "_key", "left").join(nb_best, "text", "left")
               .select("text",
                       F.when(F.col("k_origin").isNotNull(), "same_model")
                       .when(F.col("w_origin").isNotNull(), "words").alias("method"),
                       F.coalesce("k_origin", "w_origin").alias("origin"),
                       F.coalesce("k_conf", "w_conf").alias("confidence")))
    confident = F.col("confidence") >= min_confidence
    best = guesses.select(
        "text", F.when(confident, F.col("origin")).alias("guessed_origin"),
        F.round("confidence", 4).alias("confidence"), F.when(confident, F.col("method")).alias("method"))
    return (unmatched_rows.join(best, unmatched_rows["make_model"] == best["text"], "left")
            .select("source_file", "line_no", "make_model", "guessed_origin", "confidence", "method"))
