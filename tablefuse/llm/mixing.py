"""Mixing sources of documents to target weights, into output shards that each hold a fair mix.

Each source gets a target of words by weight, at most a few times its size.
Its documents lie on a line in a random, repeatable order, and the mix takes
the line from its start, again from the start where the target is above the
source's size, and ends within a document if the target does.  So the words
taken meet the target, and no document is taken more often than ``most``
times.

The line is cut into blocks of equal length.  How many blocks of each source
go to which output shard is drawn by a splitting tree: the root has all blocks
of all sources, and each node deals half of its blocks to each side by a
multivariate hypergeometric draw, as if all blocks were shuffled together.  The
quotas are exact at every node.  A node's draw depends only on the seed and its
place in the tree, so each task finds the shard of a block by itself, walking
down from the root, and blocks of different shards never overlap.  Within a
shard the documents are ordered at random.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.llm.words import count_words, split_words
from tablefuse.sources.workspace import ensure_checkpoint_dir

#: Sources that a mix may name; their quotas are sent to every task.
MOST_SOURCES = 100_000


@dataclass(frozen=True)
class Mix:
    """``weights`` go to the sources in order of their names (null last), repeating."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5  # words to take, as a share of all words
    most: int = 2  # times that a document is taken at most
    block_words: int = 1 << 14
    shard_blocks: int = 256
    seed: int = 7


def targets(sizes: list[int], mix: Mix) -> list[float]:
    """Words to take from each source: by weight, at most ``most`` times its size, the excess shared out again."""
    goal = mix.share * sum(sizes)
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    out = [0.0] * len(sizes)
    free = list(range(len(sizes)))
    while free:
        level = max(0.0, goal - sum(out)) / sum(weights[i] for i in free)
        full = [i for i in free if level * weights[i] > mix.most * sizes[i]]
        for i in full or free:
            out[i] = float(mix.most * sizes[i]) if full else level * weights[i]
        free = [i for i in free if i not in set(full)] if full else []
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int, node: int) -> np.ndarray:
    """How many blocks of each source go to the first half of a node's shards."""
    total = int(quotas.sum())
    left = total * (shards // 2) // shards
    rng = np.random.default_rng([seed, node])
    return rng.multivariate_hypergeometric(quotas, left, method="marginals") if total else quotas


def shard_of(source: np.ndarray, block: np.ndarray, quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """The shard of each (source, block), walking down the splitting tree with all of them together."""
    out = np.zeros(len(source), np.int64)
    todo = [(1, 0, shards, quotas, np.arange(len(source)), block)]
    while todo:
        node, first, n, has, rows, at = todo.pop()
        if n == 1:
            out[rows] = first
            continue
        left = split_quotas(has, n, seed, node)
        goes = at < left[source[rows]]
        if goes.any():
            todo.append((2 * node, first, n // 2, left, rows[goes], at[goes]))
        if not goes.all():
            rest = ~goes
            todo.append((2 * node + 1, first + n // 2, n - n // 2, has - left, rows[rest], (at - left[source[rows]])[rest]))
    return out


def draw(docs: DataFrame, keep: list[str], mix: Mix = Mix(), id_col: str = "doc_id", source_col: str = "source",
         text_col: str = "text") -> DataFrame:
    """What the mix takes of each row of ``docs``: (doc, size, source_size, target, pieces).

    ``doc`` is a struct of the columns ``keep``.  ``pieces`` has a struct (shard,
    place, words) for each time that the row is taken: the output shard, a random
    number that orders the shard, and how many of the row's words are taken,
    from its start.  It is empty for rows outside the mix and for null or
    wordless texts.  A null source is a source of its own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select(F.struct(*keep).alias("doc"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
                        F.xxhash64(F.lit(mix.seed), F.col(id_col), F.col(text_col)).alias("place"))
    if text_col not in keep:  # then the rows are small, and the texts need not be read again
        sized = sized.checkpoint()
    bits = max(1, (docs.count() >> 10).bit_length())  # about a thousand rows of a source for each stretch of its line
    sized = sized.withColumn("stretch", F.shiftrightunsigned("place", 64 - bits))
    sums = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words")).checkpoint()
    sources = sums.groupBy("source").agg(F.sum("words").alias("words")).orderBy(F.asc_nulls_last("source")).limit(MOST_SOURCES + 1).collect()
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"a mix takes at most {MOST_SOURCES} sources")
    aims = targets([r["words"] for r in sources], mix)
    takes = [round(t) for t in aims]
    quotas = np.array([-(-t // mix.block_words) for t in takes], np.int64)
    shards = max(1, -(-int(quotas.sum()) // mix.shard_blocks))
    named = F.broadcast(spark.createDataFrame(
        [(i, r["source"], r["words"], aims[i], takes[i]) for i, r in enumerate(sources)],
        f"source_no int, name {docs.schema[source_col].dataType.simpleString()}, source_size bigint, target double, takes bigint"))

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(named, df["source"].eqNullSafe(named["name"])).drop("source", "name")

    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered(sums).select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("from"))
    within = Window.partitionBy("source_no", "stretch").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (numbered(sized).withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, ["source_no", "stretch"]).withColumn("start", F.col("start") + F.col("from")))

    @F.pandas_udf("bigint")
    def shard(source_no: pd.Series, block: pd.Series) -> pd.Series:
        # blocks past the target are of pieces without words, which are left out below
        at = np.minimum(block.to_numpy(), np.maximum(quotas[source_no.to_numpy()] - 1, 0))
        return pd.Series(shard_of(source_no.to_numpy(), at, quotas, shards, mix.seed))

    def piece(turn: int) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("takes") - start)).cast("bigint")
        return F.struct(shard("source_no", F.floor(start / mix.block_words)).alias("shard"),
                        F.xxhash64("place", F.lit(turn)).alias("place"), words.alias("words"))

    return placed.select("doc", "size", "source_size", "target",
                         F.filter(F.array(*map(piece, range(mix.most))), lambda x: x["words"] > 0).alias("pieces"))


def mixed(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``mix_shard``, a row for each time that a document is taken.

    A column ``mix_shard`` that ``docs`` has already, from an earlier mix, is replaced.

    Rows of a shard lie together, in random order.  Where the mix takes only
    part of a document (once for each source), its text is the words taken,
    joined by single spaces.
    """
    docs = docs.drop("mix_shard")
    drawn = draw(docs, docs.columns, mix, id_col, source_col, text_col).select("doc", "size", F.explode("pieces").alias("piece"))
    text = F.when(F.col("piece.words") == F.col("size"), F.col("doc")[text_col]).otherwise(
        F.array_join(F.slice(split_words(F.col("doc")[text_col]), 1, F.col("piece.words").cast("int")), " "))
    return (drawn.withColumn("text", text).repartition("piece.shard").sortWithinPartitions("piece.shard", "piece.place")
            .select(*(F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns),
                    F.col("piece.shard").alias("mix_shard")))
