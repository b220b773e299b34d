"""Every query over the standard tables returns a row for each row of its table, with the columns it promises."""

import pytest

from tablefuse.llm import queries

EXPECTED = {
    "near_duplicate_documents": ("documents", ["doc_id", "fingerprint", "component_id"]),
    "near_duplicate_vectors": ("embeddings", ["vec_id", "n_links", "component_id", "kept"]),
    "mixed_documents": ("documents", ["doc_id", "size", "source_size", "target", "taken"]),
    "judged_pages": ("pages", ["page_id", "host", "path", "rule"]),
    "document_licenses": ("documents", ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
    "toxic_documents": ("documents", ["doc_id", "held_out", "score", "predicted"]),
    "document_secrets": ("documents", ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    "document_quality": ("documents", ["doc_id", "held_out", "score", "predicted"]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_whole_table(spark, data_root, name):
    table, columns = EXPECTED[name]
    folder = f"{data_root}/sf0.001"
    found = getattr(queries, name)(spark, folder)
    assert found.columns[:len(columns)] == columns
    assert len(found.collect()) == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_benchmark_passages(spark, data_root):
    found = queries.benchmark_passages(spark, f"{data_root}/sf0.001").collect()
    assert found and all(r.similarity >= 0.8 for r in found)


def test_searches_return_full_lists(spark, data_root):
    folder = f"{data_root}/sf0.001"
    vectors = queries.nearest_vectors(spark, folder).collect()
    assert len(vectors) == 20 * spark.read.parquet(f"{folder}/embeddings.parquet").filter("vec_id % 20 = 0").count()
    assert {r["rank"] for r in queries.best_documents(spark, folder).collect()} == set(range(1, 11))
