from tablefuse.sources.workspace import ensure_checkpoint_dir, path_exists, work_dir


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = ensure_checkpoint_dir(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    stable = work_dir(spark, "some_job")
    assert "tablefuse" in stable and stable.endswith("some_job")
    a, b = work_dir(spark, "some_job", fresh=True), work_dir(spark, "some_job", fresh=True)
    assert a != b and a.startswith(stable)
    assert not path_exists(spark, a)
