from quarry.session import checkpoint_root, work_dir


def test_checkpoint_root_is_the_sessions_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))

