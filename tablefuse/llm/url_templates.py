"""URL filters: host and path rules, and path templates learned for what no rule fits.

The paths of each host form a tree of segments.  Going down from the host,
level by level,

* segments that few of their siblings' pages have (page numbers, titles) are
  generalised into a wildcard ``*``;
* sibling branches that can't be told apart statistically from all siblings
  together are merged into one branch ``~``: the shapes of the segments that
  follow, and the share of bad pages among the labelled ones, must lie within
  Hoeffding bounds.

The tree goes down to the last segment of every path.  Segments that all paths
of a branch share are passed in one step.  Where a branch has a single path
left, or too few pages for any bound to tell them apart, all that follows is
known to merge, and is named at once.

Each path through the resulting tree is a template.  Pages that a rule judges
are its labels.  A template is rejected if the share of bad pages among its
labelled ones, smoothed towards a prior, is high.  So pages without a rule are
blocked where the labelled pages of the same kind are bad, and allowed where
there is no evidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefuse.sources.workspace import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Kinds of path segments whose shares tell branches apart.
SHAPES = {"end": r"\A\z", "number": r"\A[0-9]+\z", "numbered": r"\A[0-9]+[^0-9]", "name": r"\A[^0-9]+\z"}

#: Keys with more than this part of all rows are sent to all tasks; so there are never more such keys.
MOST_LARGE = 1000


@dataclass(frozen=True)
class TreeSettings:
    least_share: float = 0.05  # of its siblings' pages, for a segment to stay as it is
    least_pages: int = 5
    doubt: float = 0.05  # chance that the bound keeps equal branches apart
    prior_bad: float = 0.2  # smoothing: so many bad pages ...
    prior_pages: float = 1.0  # ... among so many are added to each template
    reject_at: float = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty if it is null or has no ``://``."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    after_host = F.regexp_replace(rest, r"\A[^/?#]*", "")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(after_host, r"\A[^?#]*", 0)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path from the first ``/``) that fits a page; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        out = F.when(fits, rule).otherwise(out)
    return out


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("paths", "pages", "labelled", "bad", *SHAPES)))


def _joined(rows: DataFrame, found: DataFrame, keys: list[str], many: int) -> DataFrame:
    """``rows`` with what ``found`` says about their keys, and no task for a key alone.

    ``found`` has one row for each key, with the number of its ``members`` among
    ``rows``.  Keys with ``many`` members or more are sent to all tasks, the
    others are shuffled.
    """
    large = F.broadcast(found.filter(F.col("members") >= many).drop("members"))
    small = found.filter(F.col("members") < many).drop("members")
    return rows.join(large, keys).unionByName(rows.join(large.select(*keys), keys, "left_anti").join(small, keys))


def _generalised(segments: Column) -> Column:
    """Segments as a template names those that nothing tells apart."""
    return F.array_join(F.transform(segments, lambda x: F.when(x == "", "/").otherwise("/~")), "")


def _past_shared(rows: DataFrame, many: int) -> DataFrame:
    """Name at once all segments that the paths of a branch begin with alike, however many they are."""
    ends = rows.groupBy("host", "template").agg(F.min("segments").alias("low"), F.max("segments").alias("high"), F.count("*").alias("members"))
    # what the first and the last path in order begin with, all between them begin with
    unlike = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False)
    shared = ends.select("host", "template", "members", F.when(unlike == 0, F.size("low")).otherwise(unlike - 1).cast("int").alias("shared")).checkpoint()
    return (_joined(rows, shared, ["host", "template"], many)
            .withColumn("template", F.concat("template", _generalised(F.slice("segments", F.lit(1), F.col("shared")))))
            .withColumn("segments", F.slice("segments", F.col("shared") + 1, F.size("segments") - F.col("shared"))).drop("shared"))


def templates(paths: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Give each row of ``paths`` its template.

    ``paths`` has distinct (host, path) with the numbers ``pages``, ``labelled``
    and ``bad``; returned are its columns and ``template``.
    """
    columns = [*paths.columns, "template"]
    # the segments of a row are those that its template doesn't name yet
    rows = paths.withColumn("segments", F.split(F.regexp_replace("path", r"\A/", ""), "/")).withColumn("template", F.lit("")).checkpoint()
    many = 1 + rows.count() // MOST_LARGE
    bound = math.sqrt(0.5 * math.log(2 / settings.doubt))
    few = min(settings.least_pages, 4 * bound * bound)  # below it, segments are rare and shares, at most 1 apart, lie within the bounds
    done: list[DataFrame] = []

    def differs(part: str, whole: str, n: str, all_n: str) -> Column:
        gap = F.abs(F.col(part) / F.col(n) - F.col(whole) / F.col(all_n))
        return (F.col(n) > 0) & (F.col(all_n) > 0) & (gap > bound * (1 / F.sqrt(n) + 1 / F.sqrt(all_n)))

    while True:
        rows = _past_shared(rows, many).withColumn("segment", F.coalesce(F.get("segments", F.lit(0)), F.lit(""))).checkpoint()
        following = F.coalesce(F.get("segments", F.lit(1)), F.lit(""))
        found = _sums(rows.select("host", "template", "segment", "pages", "labelled", "bad", *(
            F.when(following.rlike(shape), F.col("pages")).otherwise(0).alias(name) for name, shape in SHAPES.items()), F.lit(1).alias("paths")),
            "host", "template", "segment").checkpoint()
        siblings = found.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"), F.count("*").alias("members"))
        common = (F.col("segment") == "") | (F.col("pages") >= F.greatest(F.lit(settings.least_pages), settings.least_share * F.col("all_pages")))
        named = (_joined(found, siblings, ["host", "template"], many)
                 .withColumn("branch", F.when(common, F.col("segment")).otherwise("*")).drop("all_pages").checkpoint())
        branches = _sums(named, "host", "template", "branch")
        together = _sums(branches, "host", "template").toDF("host", "template", *(f"all_{c}" for c in ("paths", "pages", "labelled", "bad", *SHAPES)))
        apart = reduce(Column.__or__, [differs("bad", "all_bad", "labelled", "all_labelled")]
                       + [differs(s, f"all_{s}", "pages", "all_pages") for s in SHAPES])
        merged = (branches.join(together, ["host", "template"])  # at most 1 / least_share branches and two more for each template
                  .select("host", "template", "branch", F.col("paths").alias("members"),
                          F.when(apart | (F.col("branch") == ""), F.col("branch")).otherwise("~").alias("node"),
                          ((F.col("all_pages") < few) | (F.col("all_paths") == 1)).alias("merges"))).checkpoint()
        names = (_joined(named, merged, ["host", "template", "branch"], many)
                 .select("host", "template", "segment", "node", "merges", F.col("paths").alias("members")).checkpoint())
        named_now = F.when(F.col("merges"), _generalised(F.col("segments"))).otherwise(F.concat(F.lit("/"), "node"))
        rows = (_joined(rows, names, ["host", "template", "segment"], many)
                .withColumn("ended", F.col("merges") | (F.size("segments") == 0))
                .withColumn("template", F.when(F.size("segments") > 0, F.concat("template", named_now)).otherwise(F.col("template")))
                .withColumn("segments", F.slice("segments", F.lit(2), F.greatest(F.size("segments") - 1, F.lit(0))))
                .drop("node", "segment", "merges").checkpoint())
        done.append(rows.filter("ended").select(columns))
        rows = rows.filter("not ended").drop("ended")
        if rows.filter(F.size("segments") > 0).isEmpty():
            return reduce(DataFrame.unionByName, done, rows.select(columns))


def judged(pages: DataFrame, rules: dict[str, str], settings: TreeSettings = TreeSettings(), id_col: str = "page_id",
           url_col: str = "url") -> DataFrame:
    """(``id_col``, host, path, rule, template, purity, verdict) for every row of ``pages``.

    ``rules`` maps rules such as ``example.com/en/`` to ``allow`` or ``block``;
    the longest that fits a page decides.  Other pages are blocked if their
    template is rejected.  ``purity`` is the smoothed share of bad pages of the
    template.  Null URLs and those without ``://`` have an empty host and path,
    and are judged like other pages.  Repeated rows stay.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    said = verdicts[rule] if rules else F.lit(None).cast("string")
    paths = (parsed.groupBy("host", "path").agg(F.count("*").alias("pages")).select("*", rule.alias("rule"), said.alias("said"))
             .withColumn("labelled", F.when(F.col("said").isNull(), 0).otherwise(F.col("pages")))
             .withColumn("bad", F.when(F.col("said") == "block", F.col("pages")).otherwise(0)))
    placed = templates(paths, settings).checkpoint()
    purity = (F.sum("bad") + settings.prior_bad) / (F.sum("labelled") + settings.prior_pages)
    purities = placed.groupBy("host", "template").agg(purity.alias("purity"), F.count("*").alias("members")).checkpoint()
    decided = _joined(placed, purities, ["host", "template"], 1 + placed.count() // MOST_LARGE).select(
        "host", "path", "rule", "template", "purity",
        F.coalesce("said", F.when(F.col("purity") >= settings.reject_at, "block").otherwise("allow")).alias("verdict"))
    return parsed.join(decided, ["host", "path"]).select(F.col("id").alias(id_col), "host", "path", "rule", "template", "purity", "verdict")
