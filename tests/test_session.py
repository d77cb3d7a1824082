"""Session helpers: the shared folder comes from the session; run folders are fresh."""

from tidemark.session import recommended_conf, run_dir, shared_dir


def test_shared_folder_is_the_sessions_checkpoint_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == folder.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(folder.rstrip("/") + "/runs/job-")


def test_recommended_settings_enable_adaptive_execution_and_cleanup():
    conf = recommended_conf(executor_cores_total=1000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "4000"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.cleaner.referenceTracking.cleanCheckpoints"] == "true"
