"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from tonemeter.plans.store import output_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for one run of one operator.

    ``save`` writes a table there and reads it back: later steps then neither repeat the work before
    it nor depend on an executor that may be lost, and Spark knows the table's true size when it
    chooses how to join it.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"

    def save(self, table: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def free(self) -> None:
        """Let Spark delete the shuffle files of finished steps now: it does so when the driver collects garbage."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
