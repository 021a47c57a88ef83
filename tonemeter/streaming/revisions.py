"""Merge the revision feed into the curated articles as a stream.

Each micro-batch is merged into the article table in place, as the batch job does it: an article takes the
revision with the highest number, and only partitions with a newly revised article are written. Every row
remembers its revision, so a replayed batch, a repeated delivery or an older revision that comes late changes
nothing. Structured Streaming's checkpoint keeps the progress, in the same folder as the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemeter.plans import curation, store
from tonemeter.sources.tables import REVISIONS_SCHEMA, table_path


def run_revision_stream(spark: SparkSession, folder: str, root: str | None = None, files_per_batch: int | None = None,
                        source: str | None = None) -> str:
    """Merge every available revision file; return the state folder of the article table."""
    feed = source or table_path(folder, "article_revisions")
    state, signature = curation.revised_state(spark, folder, root, "articles_revised_by_stream", feed)
    stream = store.stream_parquet(spark, REVISIONS_SCHEMA, feed, files_per_batch)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        curation.apply_revisions(batch.sparkSession, state, signature, batch)

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def revisions_stream_apply(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the revision feed and return the curated articles with revisions applied."""
    return curation.revised_articles(spark, run_revision_stream(spark, folder, root))
