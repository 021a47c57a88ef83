"""Labelled texts for training and judging classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum, on which a model is judged and never trained."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, seed: int = 0) -> list:
    """Up to ``most`` labelled texts for each value of ``label``, drawn by a hash of the id, none of them held out."""
    rated = labels.where(F.col(label).isNotNull() & ~held_out()).select(F.col("doc_id").alias("_id"), F.col(label).alias("label"))
    values = [row["label"] for row in rated.select("label").distinct().collect()]
    chosen = None
    for value in sorted(values):
        part = rated.where(F.col("label") == value).orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return []
    rows = documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
    return sorted(rows.collect())
