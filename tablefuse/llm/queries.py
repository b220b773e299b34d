"""The corpus operations applied to the standard tables, one function (spark, data_dir) each.

The operators have their own, more general interfaces; these functions choose
the production parameters and derive digest columns from the operators' output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefuse.llm import ball_tree, decontaminate, licenses, max_score, mixing, quality_rules, secret_scan, simhash_dedup, toxicity, url_templates, vector_dedup

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Marks the third of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document (3-word shingles, 2 bits)."""
    found = simhash_dedup.simhash_components(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return vector_dedup.vector_components(_table(spark, data_dir, "embeddings"), least_cosine=0.9)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at weights 3, 1, 2, and the shards they are dealt to."""
    drawn = mixing.draw(_table(spark, data_dir, "documents"), ["doc_id"], mixing.Mix(weights=(3, 1, 2), share=1.5, most=2))
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, piece: n + piece["words"])
    return drawn.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"),
                        F.transform("pieces", lambda piece: piece["shard"]).alias("shards"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page: of the longest rule, else of the page's learned path template."""
    return url_templates.judged(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds, at a 5-word shingle similarity of 0.8 or more."""
    return decontaminate.passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), shingle=5, least_similarity=0.8)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scanned(_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["first_word"])
    return found.select("doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), F.col("exact_labels").alias("base_labels"), "labels", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.trained(docs, training_labels(spark, data_dir))
    return toxicity.scored(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials: those that patterns find, and all with those that fit a learned format."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.found_secrets(docs, secret_scan.learned_formats(docs))
    by_pattern = F.filter("spans", lambda s: s["kind"] != "format")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, secret_scan.KINDS[:3]),
                        F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.trained(docs, training_labels(spark, data_dir))
    return quality_rules.scored(docs, rules).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ball_tree.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return max_score.top_vectors(vectors.filter("vec_id % 20 = 0"), vectors, k=20, scale=64)
