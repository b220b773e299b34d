"""The physical plans have the intended shape."""

import os

import pytest

from tablefuse.plans import facts, jobs, quality
from tablefuse.sources.tables import Tables


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


BATCH_JOBS = ["origin_report", "corrected_facts", "enriched_facts", "update_audit",
              "top_models_per_state", "contains_join_large_lookup",
              "brand_pattern_disagreement", "multi_brand_matches", "count_anomaly_flags",
              "approx_count_quantiles_by_state", "share_by_brand"]


@pytest.mark.parametrize("name", [*BATCH_JOBS, "validate_report_rows"])
def test_no_cartesian_product_or_python_evaluation(spark, data, name):
    if name == "validate_report_rows":  # its job stores the result; this is the plan that computes it
        text = plan(quality.validate_report_rows(facts.current_reports(Tables(spark, data).theft_reports)))
    else:
        text = plan(getattr(jobs, name)(spark, data))
    for bad in ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]:
        assert bad not in text


def test_brand_lookup_is_broadcast_and_facts_are_not(spark, data):
    text = plan(jobs.enriched_facts(spark, data))
    assert "BroadcastNestedLoopJoin" in text and "BuildRight" in text


def test_large_lookup_join_is_an_equi_join(spark, data):
    text = plan(jobs.contains_join_large_lookup(spark, data))
    assert "BroadcastNestedLoopJoin" not in text
    assert "Join Inner" in text or "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_top_k_needs_no_full_sort(spark, data):
    text = plan(jobs.origin_report(spark, data))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, data):
    text = plan(jobs.lenient_numeric_cast(spark, data))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "make_model" not in read and "state" not in read and "thefts" in read


def test_join_filters_reach_the_scans(spark, data):
    text = plan(jobs.apply_updates(spark, data))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("IsNotNull(source_file)" in line and "IsNotNull(loaded_at)" in line for line in pushed)
    assert any("IsNotNull(agency)" in line and "IsNotNull(make_model)" in line for line in pushed)


def test_each_model_year_sits_in_one_partition(spark, data):
    from pyspark.sql import functions as F

    placed = jobs.repartition_by_model_year(spark, data).withColumn("_p", F.spark_partition_id())
    spread = placed.groupBy("model_year").agg(F.countDistinct("_p").alias("n")).collect()
    assert spread and all(r.n == 1 for r in spread)
    assert placed.count() == jobs.enriched_facts(spark, data).count()


def test_row_counts_match_brands_once(spark, data):
    assert plan(jobs.enriched_row_count(spark, data)).count("contains(") <= 2  # once in the tree, once in the details
