"""From raw documents to the pieces of a training mix, in five stages.

Each stage takes all documents that the one before kept, as a table with the columns of ``documents``.
``run`` writes every stage's result as Parquet in the folder that all executors share and reads it
again, so a lost executor costs no more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemeter.llm.mixing import mix_documents
from tonemeter.llm.near_duplicates import keep_one_of_each_group
from tonemeter.llm.pieces import encode_documents, load_model
from tonemeter.llm.private_data import without_private_data
from tonemeter.llm.quality_rules import keep_good_documents
from tonemeter.llm.shared import Workspace, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each_group(docs, Workspace(spark, "near-duplicates"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of private data."""
    return without_private_data(docs, Workspace(spark, "private-data"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources come to their target shares."""
    return mix_documents(docs, Workspace(spark, "mixing"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text into the ids of its pieces."""
    return encode_documents(docs, load_model())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    space = Workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        space.free()
    return docs
