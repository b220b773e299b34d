"""Substring join: attach lookup rows whose pattern occurs inside a text column.

There is no equality key, so the join strategy decides the cost:

* ``broadcast``: copy the lookup to every task and test each (row, pattern)
  pair with ``contains``.  No shuffle of the facts at all; right for small
  lookups such as a brand list.  Used only behind a size check.
* ``ngram``: for lookups too large to copy.  The distinct texts are exploded
  into their distinct substrings of length 1..n; a pattern shorter than n is
  joined on equality with a substring of its own length, a longer one on its
  rarest n-character substring, and every candidate is verified with
  ``contains``.  This is an
  equi-join, so both sides are hash-partitioned and nothing is broadcast; it
  is exact for every non-empty pattern.  Matches are found per distinct text
  and joined back to the rows, so a text repeated on millions of rows is
  matched once.
* ``distinct``: broadcast the lookup, but test only the distinct texts and
  join the matches back to the rows; pays a shuffle to save comparisons
  when texts repeat heavily and the lookup is long.
* ``auto``: ``broadcast`` when the lookup has at most ``max_broadcast_rows``
  rows and about a megabyte of text (measured on a bounded ``limit``),
  ``ngram`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 10_000
# About 1 MB of lookup text: copied to every task and tested against every row.
DEFAULT_MAX_BROADCAST_CHARS = 1_000_000
DEFAULT_GRAM = 4


def lookup_fits_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                          max_chars: int = DEFAULT_MAX_BROADCAST_CHARS) -> bool:
    """True when ``lookup`` has at most ``max_rows`` rows and ``max_chars`` characters of text.

    Both are measured on at most ``max_rows + 1`` rows, so checking a huge
    table reads only that many.
    """
    texts = [F.coalesce(F.length(F.col(f.name)), F.lit(0))
             for f in lookup.schema.fields if f.dataType.simpleString() == "string"]
    chars = sum(texts[1:], texts[0]) if texts else F.lit(0)
    rows, total = lookup.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(chars), F.lit(0))).first()
    return rows <= max_rows and total <= max_chars


def _resolve(strategy: str, lookup: DataFrame, max_rows: int) -> str:
    if strategy == "auto":
        return "broadcast" if lookup_fits_broadcast(lookup, max_rows) else "ngram"
    if strategy not in ("broadcast", "ngram", "distinct"):
        raise ValueError(f"unknown substring join strategy: {strategy}")
    return strategy


def _check_names(facts: DataFrame, lookup: DataFrame) -> None:
    clash = set(facts.columns) & set(lookup.columns)
    if clash:
        raise ValueError(f"fact and lookup columns clash: {sorted(clash)}; rename one side first")


def _substrings(text: Column, n: int) -> Column:
    """Distinct substrings of ``text`` with lengths 1..n (text must be non-empty)."""
    length = F.length(text)
    per_len = F.transform(
        F.sequence(F.lit(1), F.least(F.lit(n), length)),
        lambda k: F.transform(F.sequence(F.lit(1), length - k + 1),
                              lambda i: F.substring(text, i, k)),
    )
    return F.array_distinct(F.flatten(per_len))


def _windows(text: Column, n: int) -> Column:
    """Distinct substrings of exactly ``n`` characters of ``text`` (length at least n)."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - n + 1),
                                        lambda i: F.substring(text, i, n)))


def text_pattern_pairs(texts: DataFrame, text: str, lookup: DataFrame, pattern: str,
                       n: int = DEFAULT_GRAM) -> DataFrame:
    """Pairs of a distinct text and a lookup row whose pattern it contains (n-gram join).

    ``texts`` has one column, ``text``.  Lookup rows with a NULL pattern match
    nothing, and an empty pattern matches every non-NULL text.  The result has
    ``text`` followed by the lookup columns.

    A pattern shorter than n is its own key.  A longer one is keyed by one of
    its n-character substrings: every occurrence of the pattern contains all
    of them, so any one gives an exact candidate set once ``contains``
    verifies.  Each distinct pattern takes the substring found in the fewest
    texts (counted in one aggregation over the exploded texts), which keeps
    patterns with a common prefix from piling onto one join key.
    """
    grams = (texts.filter(F.length(text) > 0)
             .select(F.col(text), F.explode(_substrings(F.col(text), n)).alias("_gram")))
    usable = lookup.filter(F.col(pattern).isNotNull())
    freq = grams.filter(F.length("_gram") == n).groupBy("_gram").agg(
        F.count(F.lit(1)).alias("_texts"))
    long_patterns = (usable.filter(F.length(pattern) >= n).select(F.col(pattern).alias("_p"))
                     .distinct())
    candidates = (long_patterns.select("_p", F.explode(_windows(F.col("_p"), n)).alias("_gram"))
                  .join(freq, "_gram", "left")
                  .withColumn("_texts", F.coalesce(F.col("_texts"), F.lit(0))))
    chosen = candidates.groupBy("_p").agg(
        F.min_by("_gram", F.struct("_texts", "_gram")).alias("_key"))
    keyed = (usable.join(chosen, usable[pattern] == chosen["_p"], "left")
             .withColumn("_gram", F.coalesce(F.col("_key"), F.col(pattern)))
             .drop("_p", "_key"))
    if not usable.filter(F.length(pattern) == 0).isEmpty():
        # An empty pattern is its own key too; only then does every text need that key.
        grams = grams.unionByName(texts.filter(F.col(text).isNotNull()).select(text, F.lit("").alias("_gram")))
    return (grams.join(keyed, "_gram")
            .filter(F.col(text).contains(F.col(pattern)))
            .select(text, *lookup.columns))


def contains_join(facts: DataFrame, lookup: DataFrame, text: str, pattern: str,
                  how: str = "inner", strategy: str = "auto",
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  n: int = DEFAULT_GRAM) -> DataFrame:
    """Join ``facts`` to ``lookup`` where ``facts[text]`` contains ``lookup[pattern]``.

    Matching is literal and case-sensitive; NULL texts or patterns match
    nothing.  ``how`` is ``inner`` (one row per matching pair, fact columns
    first), ``left_anti`` (facts without any match) or ``left_semi`` (facts
    with at least one).  An empty pattern matches every non-NULL text.
    """
    _check_names(facts, lookup)
    chosen = _resolve(strategy, lookup, max_broadcast_rows)
    if chosen == "broadcast":
        return facts.join(F.broadcast(lookup), F.col(text).contains(F.col(pattern)), how)

    # The distinct texts go by a name that no column of the facts has, so that dropping it leaves those whole.
    key = "_matched_" + text
    while key in facts.columns or key in lookup.columns:
        key = "_" + key
    texts = facts.select(F.col(text).alias(key)).filter(F.col(key).isNotNull()).distinct()
    if chosen == "distinct":
        pairs = texts.join(F.broadcast(lookup), F.col(key).contains(F.col(pattern)))
    else:
        pairs = text_pattern_pairs(texts, key, lookup, pattern, n)
    if how == "inner":
        return facts.join(pairs, facts[text] == pairs[key]).drop(key)
    matched = pairs.select(key).distinct()
    return facts.join(matched, facts[text] == matched[key], how)


def unmatched(facts: DataFrame, lookup: DataFrame, text: str, pattern: str,
              strategy: str = "auto", max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Facts that no lookup row matches; with ``contains_join`` they cover every fact."""
    return contains_join(facts, lookup, text, pattern, "left_anti", strategy, max_broadcast_rows)
