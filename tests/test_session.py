import time

from beatbook.concurrency import map_concurrently
from beatbook.session import temporary_settings

SETTING = "spark.sql.files.minPartitionNum"


def test_concurrent_temporary_settings_are_isolated_and_restored(spark):
    def read_with_override(value):
        with temporary_settings(spark, {SETTING: value}):
            time.sleep(0.05 * int(value))
            return spark.conf.get(SETTING)

    assert map_concurrently(spark, read_with_override, ["1", "2", "3"]) == [
        "1",
        "2",
        "3",
    ]
    assert spark.conf.get(SETTING, None) is None


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = map_concurrently(
            spark, sc.getLocalProperty, ["spark.jobGroup.id"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"] * 2
