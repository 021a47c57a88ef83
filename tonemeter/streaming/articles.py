"""Score the article feed as a stream.

Each micro-batch is scored with the batch plan (its own current versions,
topic sentences, lexicon joins) and appended to a change log: one row per
article seen in the batch, with its version time and its score (null when
that version has no scored sentence). The log is partitioned by batch id and
every batch overwrites only its own partition, so a batch replayed after a
failure rewrites the same rows instead of adding them twice. Structured
Streaming's checkpoint keeps the source progress.

The up-to-date score table is a view of the log: per article, the entry with
the latest version time. An older version that arrives late loses to the
newer one already logged, an exact repeat changes nothing, and an article
whose latest version no longer scores drops out. Writing a batch costs time
proportional to the batch, not to the table.

Compaction keeps reads bounded as the log grows: it folds the log up to its
last batch into a snapshot holding one entry per article (unscored entries
included, so a late older version still loses to them). The view then reads
the newest finished snapshot plus only the folders of later log batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.operators import scoring as S
from tonemeter.operators import segment as G
from tonemeter.operators.corpus import keep_current
from tonemeter.plans import store
from tonemeter.sources.reference import topic_keywords
from tonemeter.sources.tables import ARTICLES_SCHEMA, Corpus, table_path

LOG_COLUMNS = ["doc_id", "fetched_at", "date", "country", "source", "article_sentiment", "num_scored_sentences"]
META = ["date", "country", "source"]


def score_versions(batch: DataFrame, stopwords: DataFrame, lexicon: DataFrame, keywords: list[str]) -> DataFrame:
    """Per article of ``batch``: its latest version in the batch and that version's valence.

    Articles whose latest version has no scored sentence keep a row with null scores.
    """
    latest = batch.groupBy("doc_id").agg(
        F.max_by(F.struct("fetched_at", *META), "fetched_at").alias("v")
    ).select("doc_id", "v.*")
    sentences = keep_current(G.topic_sentences_of_versions(batch, keywords, META), batch).drop("fetched_at")
    scores = S.valence_scores(sentences, stopwords, lexicon, []).select(
        "doc_id", "article_sentiment", "num_scored_sentences"
    )
    return latest.join(scores, "doc_id", "left").select(*LOG_COLUMNS)


def latest_entries(log: DataFrame) -> DataFrame:
    """Per article, the log entry with the latest version time, scored or not."""
    best = F.max_by(F.struct(*LOG_COLUMNS[1:]), "fetched_at")
    return log.groupBy("doc_id").agg(best.alias("v")).select("doc_id", "v.*")


def current_scores(log: DataFrame) -> DataFrame:
    """The up-to-date score per article from a score log (latest version wins)."""
    return (
        latest_entries(log)
        .where(F.col("article_sentiment").isNotNull())
        .select("doc_id", *META, "article_sentiment", "num_scored_sentences")
    )


def _numbered_children(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """Numbers of the sub-folders of ``path`` named ``<prefix><number>``."""
    fs, p = store.fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return out


def latest_snapshot(spark: SparkSession, snapshot_root: str) -> tuple[int, str] | None:
    """``(last batch folded in, folder)`` of the newest finished snapshot, if any."""
    for batch in sorted(_numbered_children(spark, snapshot_root), reverse=True):
        path = f"{snapshot_root.rstrip('/')}/{batch}"
        if store.is_complete(spark, path):
            return batch, path
    return None


def compact_score_log(spark: SparkSession, log_path: str, snapshot_root: str) -> tuple[int, str] | None:
    """Fold the score log up to its last batch into a new snapshot; return it.

    The new snapshot is the previous one plus the log batches after it,
    reduced to one entry per article, and is written to a folder of its own
    named by the last batch it holds, so readers of the previous snapshot are
    never disturbed. Running it again with no new batch changes nothing.
    """
    batches = _numbered_children(spark, log_path, "batch_id=")
    if not batches:
        return latest_snapshot(spark, snapshot_root)
    last = max(batches)
    previous = latest_snapshot(spark, snapshot_root)
    if previous is not None and previous[0] >= last:
        return previous
    log = spark.read.parquet(log_path).where(F.col("batch_id") <= last)
    if previous is not None:
        entries = spark.read.parquet(previous[1]).select(*LOG_COLUMNS).unionByName(
            log.where(F.col("batch_id") > previous[0]).select(*LOG_COLUMNS)
        )
    else:
        entries = log.select(*LOG_COLUMNS)
    path = f"{snapshot_root.rstrip('/')}/{last}"
    store.write_table(latest_entries(entries), path)
    return last, path


def compacted_scores(spark: SparkSession, log_path: str, snapshot_root: str) -> DataFrame:
    """The up-to-date scores from the newest snapshot and the log batches after it."""
    snapshot = latest_snapshot(spark, snapshot_root)
    if snapshot is None:
        return current_scores(spark.read.parquet(log_path))
    batch, path = snapshot
    entries = spark.read.parquet(path).select(*LOG_COLUMNS)
    later = [f"{log_path}/batch_id={n}" for n in _numbered_children(spark, log_path, "batch_id=") if n > batch]
    if later:
        entries = entries.unionByName(spark.read.option("basePath", log_path).parquet(*later).select(*LOG_COLUMNS))
    return current_scores(entries)


SCORING_INPUTS = ("stopwords", "valence_lexicon", "topic_keywords")


def stream_location(spark: SparkSession, folder: str, name: str, root: str | None, source: str | None = None) -> str:
    """Folder of a stream's state, which depends on the word lists and on the files streamed so far.

    A change of lexicon, stop list, keywords or library version starts a new log, so old and new
    scores never mix. So does an article file that was changed or removed after it was scored: Spark
    passes over files it has seen, whatever they hold now.
    """
    signature = store.input_signature(spark, [table_path(folder, table) for table in SCORING_INPUTS])
    base = store.table_location(spark, f"{name}-{signature}", folder, root)
    return store.feed_state(spark, base, source or table_path(folder, "articles"))


def run_score_stream(spark: SparkSession, folder: str, root: str | None = None, files_per_batch: int | None = None,
                     source: str | None = None, name: str = "articles_stream") -> str:
    """Run the scoring stream over all available article files; return the log location."""
    c = Corpus(spark, folder)
    keywords = topic_keywords(c.topic_keywords, "migration", "substring")
    stopwords = c.stopwords
    lexicon = c.valence_lexicon
    state = stream_location(spark, folder, name, root, source)
    log_path, ckpt = f"{state}/log", f"{state}/checkpoint"
    stream = store.stream_parquet(spark, ARTICLES_SCHEMA, source or table_path(folder, "articles"), files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_versions(batch, stopwords, lexicon, keywords).withColumn("batch_id", F.lit(batch_id))
        (
            scored.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log_path


def articles_stream_scoring(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into the score log and return the up-to-date score table."""
    log_path = run_score_stream(spark, folder, root)
    return current_scores(spark.read.parquet(log_path))


def daily_country_valence(scores: DataFrame) -> DataFrame:
    """Per (country, date): scored articles, sum and mean of their valence."""
    return scores.groupBy("country", "date").agg(
        F.count("*").cast("bigint").alias("n_documents"),
        F.sum("article_sentiment").alias("sum_sentiment"),
        F.avg("article_sentiment").alias("mean_sentiment"),
    )


def stream_daily_country_valence(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily valence per country from the streamed score log.

    Late articles land in their own day because the day comes from the
    article, and a re-fetched version replaces its article's earlier entry
    before the days are summed.
    """
    log_path = run_score_stream(spark, folder, root)
    return daily_country_valence(current_scores(spark.read.parquet(log_path)))


def score_table_compaction(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into the score log, compact the log, and return the up-to-date scores.

    The result equals ``articles_stream_scoring``; later reads start from the
    snapshot instead of the whole log.
    """
    log_path = run_score_stream(spark, folder, root)
    snapshot_root = f"{stream_location(spark, folder, 'articles_stream', root)}/snapshots"
    compact_score_log(spark, log_path, snapshot_root)
    return compacted_scores(spark, log_path, snapshot_root)
