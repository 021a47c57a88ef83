"""Tables whose rows are replaced in place.

Parquet files can't be changed, but folders can be exchanged. A live table is partitioned by a hash of
``doc_id``, and an upsert writes only the partitions that hold one of its articles; all others keep their
files. While partitions are exchanged, the table's signature is replaced, so a run that was stopped in the
middle is noticed and the table is built anew.

A live table belongs to a feed that only grows. Where a file that was merged before has changed or gone, the
next run starts a new table instead of mixing old rows with new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.plans import store

#: Partitions of a new live table. More of them let small upserts leave more files alone.
PARTS = 64


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")


def live_state(spark: SparkSession, base: str, feed: str, signature: str, build: Callable[[], DataFrame], parts: int = PARTS) -> str:
    """The folder of a live table's current state: ``table`` in it holds the rows.

    ``build`` gives the first rows, each ``doc_id`` once. It is called when there is no table yet for these
    inputs (``signature``), when an upsert was cut short, or when ``feed`` lost or changed a file.
    """
    state = store.feed_state(spark, base, feed, lambda found: store.is_current(spark, f"{found}/table", signature))
    if not store.is_current(spark, f"{state}/table", signature):
        rows = build()
        rows = rows.select("*", _part(parts)).repartition(parts, "part")
        store.write_table(rows, f"{state}/table", partition_by=["part"], signature=signature)
    return state


def read_live(spark: SparkSession, state: str) -> DataFrame:
    """The table as it is now."""
    return spark.read.parquet(f"{state}/table")


def upsert(spark: SparkSession, state: str, rows: DataFrame, signature: str, parts: int = PARTS) -> int:
    """Replace or add ``rows``, each ``doc_id`` once, with all columns of the table but ``part``; returns the partitions written."""
    path = f"{state}/table"
    rows = store.saved_step(rows.select("*", _part(parts)), "upsert")
    touched = [row["part"] for row in rows.select("part").distinct().collect()]
    if touched:
        store.mark_inputs(spark, path, "being changed")
        before = spark.read.parquet(path).where(F.col("part").isin(touched))
        after = before.join(rows.select("doc_id"), "doc_id", "left_anti").unionByName(rows)
        writer = after.repartition(len(touched), "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(path)
        store.mark_inputs(spark, path, signature)
    return len(touched)
