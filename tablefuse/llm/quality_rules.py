"""Text quality by a sparse ensemble of rules over text statistics.

Small decision trees are grown on random parts of the labelled texts.  Each path
from a root down to a node is a rule: a few conditions on statistics that must
all hold.  A logistic regression with a lasso penalty gives weights to the
rules and leaves most at zero.  The rest become Spark column expressions, so
the whole corpus is scored without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefuse.llm.words import SPACES

#: Labelled texts of each class that the rules are fitted on, at most.
SAMPLE_ROWS = 4000
TREES, DEPTH, TREE_ROWS = 40, 3, 1500
#: Lasso penalty for each rule.
PENALTY = 0.004

#: name, greater, threshold
Condition = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; all are numbers for any text, null counting as empty."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, SPACES), F.split(text, "\n")
    chars, n_words, n_lines = F.greatest(F.length(text), F.lit(1)), F.size(words), F.size(lines)

    def share(kept: str) -> Column:
        """Share of characters that are left when others, given as a character class, are taken out."""
        return F.length(F.regexp_replace(text, f"{kept}+", "")) / chars

    return {
        "words": n_words.cast("double"),
        "word_length": chars / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "words_per_line": n_words / n_lines,
        "distinct_lines": F.size(F.array_distinct(lines)) / n_lines,
        "capitals": share(r"[^\p{Lu}]"),
        "symbols": share(r"[\p{L}\p{N}\s.,]"),
        "digits": share(r"[^0-9]"),
    }


@dataclass(frozen=True)
class QualityRules:
    """Log odds of good quality: ``base``, and the weight of each rule that holds."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score (0 to 1) over columns named like the statistics."""
        odds = F.lit(self.base)
        for conditions, weight in self.rules:
            holds = F.lit(True)
            for name, greater, threshold in conditions:
                holds &= (F.col(name) > threshold) if greater else (F.col(name) <= threshold)
            odds += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _paths(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, rng: np.random.Generator) -> list[tuple[Condition, ...]]:
    """The paths to all nodes below the root of a tree that splits by Gini impurity."""
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return []
    best = (np.inf, 0, 0.0)
    for k in rng.choice(x.shape[1], max(1, x.shape[1] * 2 // 3), replace=False):
        order = np.argsort(x[:, k], kind="stable")
        values, ones = x[order, k], np.cumsum(y[order])
        n = np.arange(1, len(y))
        left, right = ones[:-1], ones[-1] - ones[:-1]
        impurity = left * (1 - left / n) + right * (1 - right / (len(y) - n))
        impurity[(values[1:] == values[:-1]) | (n < 5) | (len(y) - n < 5)] = np.inf
        at = int(impurity.argmin())
        if impurity[at] < best[0]:
            best = (float(impurity[at]), int(k), float((values[at] + values[at + 1]) / 2))
    if best[0] == np.inf:
        return []
    _, k, threshold = best
    above, out = x[:, k] > threshold, []
    for greater, part in ((False, ~above), (True, above)):
        condition = (names[k], greater, threshold)
        out += [(condition,), *((condition, *rest) for rest in _paths(x[part], y[part], names, depth - 1, rng))]
    return out


def _lasso(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Weighted logistic regression with a lasso penalty, by accelerated proximal gradients."""
    x1 = np.c_[np.ones(len(x)), x]
    size = 4 / np.linalg.norm(x1 * np.sqrt(weight)[:, None], 2) ** 2
    w = ahead = np.zeros(x1.shape[1])
    for t in range(1, steps + 1):
        slope = x1.T @ (weight * (1 / (1 + np.exp(-x1 @ ahead)) - y))
        new = ahead - size * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size * penalty, 0)
        ahead, w = new + (t - 1) / (t + 2) * (new - w), new
    return float(w[0]), w[1:]


def fitted(x: np.ndarray, y: np.ndarray, names: list[str], good_weight: float = 1.0, penalty: float = PENALTY) -> QualityRules:
    """Rules fitted on rows of statistics and labels (1: good); ``good_weight`` is what a good row stands for, if others stand for one."""
    rng = np.random.default_rng(0)
    paths: dict[tuple[Condition, ...], None] = {}
    for _ in range(TREES):
        pick = rng.choice(len(y), min(len(y), TREE_ROWS))
        paths |= dict.fromkeys(_paths(x[pick], y[pick], names, DEPTH, rng))
    at = {n: i for i, n in enumerate(names)}
    holds = np.array([np.logical_and.reduce([(x[:, at[n]] > t) == g for n, g, t in p]) for p in paths]).reshape(len(paths), len(y)).T.astype(float)
    weight = np.where(y == 1, good_weight, 1.0)
    base, weights = _lasso(holds, y, weight / weight.sum(), penalty)
    return QualityRules(base, tuple((p, float(w)) for p, w in zip(paths, weights, strict=True) if abs(w) > 1e-6))


def trained(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
            sample_rows: int = SAMPLE_ROWS) -> QualityRules:
    """Rules fitted on at most ``sample_rows`` labelled texts of each class; labels other than 0 and 1 are left out.

    If only one class has texts, the rules are empty and all scores tend to it;
    without labels they are 0.5.
    """
    wanted = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id is not null and label in (0, 1)").distinct()
    sizes = {r["label"]: r["count"] for r in wanted.groupBy("label").count().collect()}
    drawn = [wanted.filter(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample_rows) for y in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")
    measures = statistics(F.col("text"))
    names = list(measures)
    table = rows.select("label", *(c.alias(n) for n, c in measures.items())).toPandas().sort_values(["label", *names])
    if table["label"].nunique() < 2:
        return QualityRules(0.0 if table.empty else 4.0 * table["label"].iloc[0] - 2.0, ())
    stands_for = [max(1, sizes[y] / sample_rows) for y in (0, 1)]
    return fitted(table[names].to_numpy(float), table["label"].to_numpy(float), names, stands_for[1] / stands_for[0])


def scored(docs: DataFrame, rules: QualityRules, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, score) for every row of ``docs``: how likely its text is of good quality."""
    measures = statistics(F.col(text_col))
    rows = docs.select(F.struct(id_col).alias("row"), *(c.alias(n) for n, c in measures.items()))
    return rows.select(f"row.{id_col}", rules.score().alias("score"))
