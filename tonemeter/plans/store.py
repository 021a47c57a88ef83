"""Where jobs write their tables, and how they write them.

Jobs write Parquet folders below a shared root. The root is the folder the
cluster names in ``spark.checkpoint.dir`` (a location every executor can
reach), read from the session; callers may pass another root explicitly.
A folder is complete when Spark's ``_SUCCESS`` marker is present. A table meant
for reuse also records a signature of the inputs it was built from (an
``_INPUTS`` file, which Spark's readers skip); a restarted job reuses the
folder only when it is complete and the inputs still have that signature, so
changed inputs are never answered with stale results.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The explicit ``root``, else the session's checkpoint folder."""
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and (own := spark.sparkContext.getCheckpointDir()):
        # Spark adds a new folder for each session to a folder set in code; what is above it stays the same.
        conf = own.rstrip("/").rpartition("/")[0]
    if not conf:
        raise ValueError("no output root: set spark.checkpoint.dir or pass root")
    return conf.rstrip("/")


def fingerprint(*parts: str) -> str:
    """Short stable digest naming outputs that belong to one set of inputs."""
    h = hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()
    return h[:16]


def table_location(spark: SparkSession, name: str, inputs: str, root: str | None = None) -> str:
    """Folder for table ``name`` derived from the input location ``inputs``."""
    return f"{output_root(spark, root)}/tonemeter/{fingerprint(inputs)}/{name}"


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (``_SUCCESS`` marker)."""
    fs, p = fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the current state of input tables: path, length and change time of every file.

    Spark lists the files and combines their hashes, so the driver gets one row for each table. The
    library version is part of the digest: tables saved by another version are rebuilt, not reused.
    """
    from tonemeter import __version__

    parts = [f"tonemeter|{__version__}"]
    for path in paths:
        fs, p = fs_path(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}|missing")
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        each = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
        parts.append("|".join(map(str, [path, *files.agg(F.count("*"), F.sum(each)).first()])))
    return fingerprint(*parts)


def feed_state(spark: SparkSession, base: str, feed: str, usable: Callable[[str], bool] = lambda state: True) -> str:
    """A folder below ``base`` for what is built step by step from ``feed``, whose files are added but never changed.

    The same folder is returned while every file seen before is still there, unchanged, and ``usable`` is
    true for it; otherwise a new one. The files seen so far are kept as a table beside it.
    """
    fs, p = fs_path(spark, base)
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit()] if fs.exists(p) else []
    last = max(numbers, default=0)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(feed).select("path", "length", "modificationTime")
    seen_path = f"{base}/{last}/files"
    if last and is_complete(spark, seen_path) and usable(f"{base}/{last}"):
        seen = spark.read.parquet(seen_path)
        if seen.join(files, files.columns, "left_anti").isEmpty():
            new = files.join(seen, files.columns, "left_anti")
            if not new.isEmpty():
                new.write.mode("append").parquet(seen_path)
            return f"{base}/{last}"
    write_table(files, f"{base}/{last + 1}/files")
    return f"{base}/{last + 1}"


def _marker(path: str) -> str:
    return path.rstrip("/") + "/_INPUTS"


def _read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = fs_path(spark, _marker(path))
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def mark_inputs(spark: SparkSession, path: str, signature: str) -> None:
    """Record from which inputs the table at ``path`` was built."""
    fs, p = fs_path(spark, _marker(path))
    out = fs.create(p, True)
    try:
        out.write(bytearray(signature.encode("utf-8")))
    finally:
        out.close()


def is_current(spark: SparkSession, path: str, signature: str) -> bool:
    """True when ``path`` holds a finished write built from inputs with ``signature``."""
    return is_complete(spark, path) and _read_marker(spark, path) == signature


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, text_rows: bool = False,
                signature: str | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back from it.

    Spark's commit protocol publishes the files only when every task has
    finished, so a stopped job leaves no half table marked complete, and
    running the job again replaces the folder with the same content.
    ``text_rows`` marks tables whose rows feed per-row text work (see
    ``read_written``). ``signature`` (see ``input_signature``) is recorded
    after the data is committed, so a folder without it is never reused.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if signature is not None:
        mark_inputs(df.sparkSession, path, signature)
    return read_written(df.sparkSession, path, text_rows)


def read_written(spark: SparkSession, path: str, text_rows: bool = False) -> DataFrame:
    """Read a table written by ``write_table``; ``text_rows`` tells that its rows feed per-row text work."""
    from tonemeter.sources import tables

    df = spark.read.parquet(path)
    return tables.text_rows(df) if text_rows else df


def reuse_or_write(df_factory, spark: SparkSession, path: str, inputs: list[str], text_rows: bool = False) -> DataFrame:
    """Read ``path`` if it was finished from the current ``inputs``; otherwise build, write and read it."""
    signature = input_signature(spark, inputs)
    if is_current(spark, path, signature):
        return read_written(spark, path, text_rows)
    return write_table(df_factory(), path, text_rows=text_rows, signature=signature)


def stream_parquet(spark: SparkSession, schema: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming Parquet source over ``path``, which may be a folder or one file.

    Structured Streaming watches folders; a single file is read by watching
    its folder with a file-name filter. Files count however old they are: by
    default Spark passes over those a week older than the newest it has seen.
    Without ``files_per_batch``, one batch takes all files that are waiting.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def saved_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder below the shared root and read it back.

    Every later pass then reads the same values, also after an executor was lost.
    """
    path = f"{output_root(df.sparkSession)}/tonemeter/steps/{name}-{uuid.uuid4().hex}"
    return write_table(df, path)
