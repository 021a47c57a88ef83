"""Readers for the corpus and reference tables, each with a declared schema.

Declaring the schema keeps a scan from inferring types file by file and lets
Spark prune columns and push filters into the Parquet reader. Paths are always
arguments: a folder holding ``<name>.parquet`` entries, or a full path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ARTICLES_SCHEMA = (
    "doc_id bigint, source string, country string, lang string, date date, "
    "fetched_at timestamp, text string"
)
REVISIONS_SCHEMA = (
    "doc_id bigint, revision int, revised_at timestamp, action string, text string"
)
BIAS_ARTICLES_SCHEMA = "doc_id bigint, bias string, outlet string, text string"
STOPWORDS_SCHEMA = "language string, word string"
VALENCE_LEXICON_SCHEMA = "word string, value int"
POLARITY_LEXICON_SCHEMA = "word string, sentiment string"
CATEGORY_DICTIONARY_SCHEMA = "category string, pattern string"
REWRITE_RULES_SCHEMA = (
    "rule_id bigint, stage string, stage_no int, position int, guard string, "
    "pattern string, replacement string"
)
TOPIC_KEYWORDS_SCHEMA = "topic string, keyword string, match_kind string"

SCHEMAS = {
    "articles": ARTICLES_SCHEMA,
    "article_revisions": REVISIONS_SCHEMA,
    "bias_articles": BIAS_ARTICLES_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
    "valence_lexicon": VALENCE_LEXICON_SCHEMA,
    "polarity_lexicon": POLARITY_LEXICON_SCHEMA,
    "category_dictionary": CATEGORY_DICTIONARY_SCHEMA,
    "rewrite_rules": REWRITE_RULES_SCHEMA,
    "topic_keywords": TOPIC_KEYWORDS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


# Tables whose rows carry text: per-row work on them is heavy.
TEXT_TABLES = {"articles", "article_revisions", "bias_articles"}


# Session setting that deals text tables into so many partitions when they are read. Unset, they stay as stored.
TEXT_PARTITIONS = "spark.tonemeter.text.partitions"


def text_rows(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session setting ``spark.tonemeter.text.partitions`` asks for.

    Splitting and rewriting run where a row is read. A small corpus stored as one large row group keeps
    all cores but one idle, and the setting helps there. It costs a shuffle of the table, so leave it
    unset for large inputs, which come in many splits anyway.
    """
    wanted = df.sparkSession.conf.get(TEXT_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return text_rows(df) if name in TEXT_TABLES else df


class Corpus:
    """The tables of one data folder, read lazily with declared schemas.

    Each table is set up once per ``Corpus``: its files are listed when it is
    first used, and a job that uses a table in several branches of its plan
    shares that one listing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._tables:
                self._tables[name] = read_table(self.spark, self.folder, name)
            return self._tables[name]
        raise AttributeError(name)
