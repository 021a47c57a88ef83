"""A Spark session configured for the library's plans.

Adaptive query execution re-plans joins and partition counts from runtime
sizes and splits skewed shuffle partitions; the session time zone is pinned
to UTC because article times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "tonemeter") -> SparkSession:
    """Create or reuse a session.

    The SQL settings below (time zone, adaptive execution, shuffle
    partitions) are applied to the session whether it is new or already
    running; the master and the UI switch take effect only when this call
    starts Spark. The checkpoint folder is set only when the cluster names none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
