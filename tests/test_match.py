import random

import pytest
from pyspark.sql import functions as F

from tablefuse.operators.match import contains_join, unmatched


def _brute(texts, patterns, keep_empty=True):
    out = []
    for i, t in texts:
        for j, p in patterns:
            if t is None or p is None:
                continue
            if p == "" and not keep_empty:
                continue
            if p in t:
                out.append((i, j))
    return sorted(out)


def _random_rows(seed, n_texts=300, n_patterns=80):
    rnd = random.Random(seed)
    alphabet = "abAB c?%_é"
    texts = [(i, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))))
             for i in range(n_texts)]
    texts.append((n_texts, None))
    pats = [(j, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))))
            for j in range(n_patterns)]
    pats.append((n_patterns, None))
    return texts, pats


@pytest.mark.parametrize("strategy", ["broadcast", "ngram", "distinct"])
@pytest.mark.parametrize("n", [2, 4])
def test_strategies_equal_brute_force(spark, strategy, n):
    texts, pats = _random_rows(7 + n)
    texts += texts[:50]  # repeated texts, as in report rows
    facts = spark.createDataFrame(texts, "id int, text string")
    lookup = spark.createDataFrame(pats, "pid int, pattern string")
    got = contains_join(facts, lookup, "text", "pattern", strategy=strategy, n=n)
    rows = sorted((r.id, r.pid) for r in got.select("id", "pid").collect())
    assert rows == _brute(texts, pats)


def test_join_and_anti_join_cover_every_fact(spark):
    texts, pats = _random_rows(3)
    facts = spark.createDataFrame(texts, "id int, text string")
    lookup = spark.createDataFrame(pats, "pid int, pattern string")
    for strategy in ["broadcast", "ngram", "distinct"]:
        matched = {r.id for r in contains_join(facts, lookup, "text", "pattern",
                                               strategy=strategy).select("id").collect()}
        missed = {r.id for r in unmatched(facts, lookup, "text", "pattern", strategy=strategy)
                  .select("id").collect()}
        assert matched.isdisjoint(missed)
        assert matched | missed == {i for i, _ in texts}


def test_wildcards_and_case_are_literal(spark):
    facts = spark.createDataFrame([(1, "Kumo Swift"), (2, "kumo?"), (3, "100% Arden_X")],
                                  "id int, text string")
    lookup = spark.createDataFrame([("Kumo",), ("?",), ("%",), ("_",), ("A%",)], "pattern string")
    got = sorted((r.id, r.pattern) for r in contains_join(facts, lookup, "text", "pattern").collect())
    assert got == [(1, "Kumo"), (2, "?"), (3, "%"), (3, "_")]


def test_empty_pattern_matches_every_text_with_broadcast(spark):
    facts = spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "id int, text string")
    lookup = spark.createDataFrame([("",)], "pattern string")
    got = sorted(r.id for r in contains_join(facts, lookup, "text", "pattern",
                                             strategy="broadcast").collect())
    assert got == [1, 2]


def test_auto_uses_broadcast_only_under_the_row_limit(spark):
    facts = spark.createDataFrame([(1, "abcdef")], "id int, text string")
    lookup = spark.createDataFrame([(p,) for p in ["abcd", "cdef", "zz"]], "pattern string")
    small = contains_join(facts, lookup, "text", "pattern", strategy="auto", max_broadcast_rows=10)
    large = contains_join(facts, lookup, "text", "pattern", strategy="auto", max_broadcast_rows=2)
    assert "BroadcastNestedLoopJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in large._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.pattern for r in small.collect()) == sorted(r.pattern for r in large.collect())


def test_clashing_column_names_are_refused(spark):
    facts = spark.createDataFrame([(1, "a")], "id int, text string")
    with pytest.raises(ValueError):
        contains_join(facts, facts.select(F.col("text")), "text", "text")


def test_ngram_pairs_equal_brute_force_with_shared_prefixes(spark):
    from tablefuse.operators.match import text_pattern_pairs

    rnd = random.Random(11)
    texts = [(i, "Mia" + "".join(rnd.choice("abcdé ") for _ in range(rnd.randint(0, 12))))
             for i in range(200)]
    pats = [(j, "Mia" + "".join(rnd.choice("abcdé") for _ in range(rnd.randint(0, 4))))
            for j in range(60)] + [(60, "ab"), (61, "a"), (62, "zzzz"), (63, "Mia")]
    tdf = spark.createDataFrame([(t,) for _, t in texts], "text string").distinct()
    ldf = spark.createDataFrame(pats, "pid int, pattern string")
    got = sorted((r.text, r.pid) for r in text_pattern_pairs(tdf, "text", ldf, "pattern", 4).collect())
    want = sorted({(t, j) for _, t in texts for j, p in pats if p in t})
    assert got == want


def test_broadcast_check_bounds_rows_and_text(spark):
    from tablefuse.operators.match import lookup_fits_broadcast

    lookup = spark.createDataFrame([("a" * 50, "x"), ("b" * 50, None), (None, "y")],
                                   "pattern string, other string")
    assert lookup_fits_broadcast(lookup, max_rows=3, max_chars=102)
    assert not lookup_fits_broadcast(lookup, max_rows=2, max_chars=10_000)
    assert not lookup_fits_broadcast(lookup, max_rows=10, max_chars=101)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_strategies_agree_on_empty_patterns(spark, how):
    facts = spark.createDataFrame([(1, "abcde"), (2, ""), (3, None), (4, "zz")], "id int, text string")
    for patterns in ([("",), ("b",), (None,), ("bcde",), ("",)], [("b",), ("zzz",)]):
        lookup = spark.createDataFrame(patterns, "pattern string")
        results = [sorted(map(str, contains_join(facts, lookup, "text", "pattern", how, **options).collect()))
                   for options in ({"strategy": "broadcast"}, {"strategy": "ngram"}, {"strategy": "distinct"},
                                   {"max_broadcast_rows": 1})]
        assert results[0] and all(r == results[0] for r in results)
