"""Session helpers: what a query shuffles leaves the disk when asked to."""

from __future__ import annotations

import time

from shelfwise.session import shuffles_freed


def _shuffled(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_shuffles_leave_the_disk_with_their_query(spark, work_dir):
    before, setting = _shuffled(spark), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    counts = spark.range(1000).groupBy("id").count()
    with shuffles_freed(spark):
        counts.repartition(3).write.parquet(f"{work_dir}/counts")
    until = time.time() + 20
    while _shuffled(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffled(spark) - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
