"""Session settings the jobs are designed for.

The jobs never set configuration themselves; a cluster's session should
enable adaptive execution (partition coalescing and skew-join splitting,
which handle the hot book, user and grid cell), keep timestamps in UTC, and
name a shared ``spark.checkpoint.dir`` for iterative and streaming state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shelfspark", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings; explicit ``extra`` settings win.

    ``shuffle_partitions`` should give partitions of roughly 128-256 MB at the
    largest shuffle (for 100 TB of ratings, tens of thousands); adaptive
    execution coalesces them when a stage is smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **extra}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
