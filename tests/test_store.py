"""Saved tables are reused only when finished from inputs in the same state."""

from __future__ import annotations

import os
import tempfile

from tonemeter.plans import store


def _counting_factory(spark, calls):
    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "x")

    return build


def test_reuse_only_while_inputs_are_unchanged(spark):
    data = tempfile.mkdtemp(prefix="tonemeter-in-")
    out = os.path.join(tempfile.mkdtemp(prefix="tonemeter-out-"), "table")
    source = os.path.join(data, "input.parquet")
    spark.range(10).write.parquet(source)
    calls: list[int] = []
    build = _counting_factory(spark, calls)

    assert store.reuse_or_write(build, spark, out, [source]).count() == 5
    assert store.reuse_or_write(build, spark, out, [source]).count() == 5
    assert len(calls) == 1

    spark.range(3).write.mode("append").parquet(source)
    assert store.reuse_or_write(build, spark, out, [source]).count() == 5
    assert len(calls) == 2


def test_finished_folder_without_signature_is_rebuilt(spark):
    data = tempfile.mkdtemp(prefix="tonemeter-in-")
    out = os.path.join(tempfile.mkdtemp(prefix="tonemeter-out-"), "table")
    source = os.path.join(data, "input.parquet")
    spark.range(4).write.parquet(source)
    store.write_table(spark.range(2), out)
    assert store.is_complete(spark, out)
    calls: list[int] = []
    store.reuse_or_write(_counting_factory(spark, calls), spark, out, [source])
    assert len(calls) == 1


def test_signature_marks_a_missing_input(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="tonemeter-in-"), "absent.parquet")
    present = tempfile.mkdtemp(prefix="tonemeter-in-")
    assert store.input_signature(spark, [missing]) != store.input_signature(spark, [present])


def test_a_nested_file_replaced_by_one_of_equal_size_counts_as_a_change(spark):
    source = tempfile.mkdtemp(prefix="tonemeter-in-")
    nested = os.path.join(source, "day=1")
    os.mkdir(nested)
    file = os.path.join(nested, "part.parquet")
    for content in (b"one", b"two"):
        with open(file, "wb") as out:
            out.write(content)
        os.utime(file, (1_700_000_000 + content[0], 1_700_000_000 + content[0]))
        os.utime(nested, (1_600_000_000, 1_600_000_000))
        os.utime(source, (1_600_000_000, 1_600_000_000))
        if content == b"one":
            before = store.input_signature(spark, [source])
    assert store.input_signature(spark, [source]) != before


def test_a_checkpoint_folder_set_in_code_gives_the_same_root_each_time(monkeypatch):
    class Session:
        """Stands for a session of which only the checkpoint folder is known; Spark ends it in a new folder each time."""

        conf = {}

        def __init__(self, own: str) -> None:
            self.sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: own)})

    assert store.output_root(Session("file:/shared/a/0f3c")) == store.output_root(Session("file:/shared/a/77be")) == "file:/shared/a"
