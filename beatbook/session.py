"""Recommended SparkSession configuration. Every job also runs in a caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Capturing a Python stack trace for every column expression takes longer than a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

_setting_locks = {}


def get_spark_submit_session(app_name: str = "beatbook") -> SparkSession:
    """Get or create a session whose master and resources are set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("beatbook")
        .config("spark.sql.shuffle.partitions", cores)
        .config(map={**SETTINGS, **LOCAL_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit.

    A per-key lock prevents one thread from restoring another thread's temporary value.
    """
    with ExitStack() as stack:
        for key, value in sorted(settings.items()):
            stack.enter_context(_setting_locks.setdefault(key, threading.RLock()))
            previous = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous)
        yield
