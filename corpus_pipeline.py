"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes each stage's result as Parquet under the session's checkpoint folder and
reads it again for the next, so a lost executor never sends the work back
beyond its stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefuse.llm import decontaminate, mixing, secret_scan, simhash_dedup, toxicity
from tablefuse.llm.queries import training_labels
from tablefuse.sources.workspace import work_dir


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose texts may have changed, with their lengths as they are now."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    return toxicity.without_toxic(docs, toxicity.trained(docs, training_labels(spark, data_dir)), reject_at=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by 2 bits or fewer."""
    return simhash_dedup.drop_near_copies(docs, shingle=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), shingle=5, least_similarity=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts replaced."""
    return _measured(secret_scan.redacted(docs, secret_scan.learned_formats(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed at weights 3, 1, 2 to one and a half times the words, dealt into shards."""
    return _measured(mixing.mixed(docs, mixing.Mix(weights=(3, 1, 2), share=1.5, most=2)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix made from all of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, "corpus", name, fresh=True)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
