"""Corpus normalisation with ordered rewrite rules.

The rule table is data: stages run by ``stage_no`` and rules by ``position``.
Each stage function below selects one stage of the table by name, so users
can run any single stage, all of them, or a rule table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.functions import rules as R
from tonemeter.functions import text as T
from tonemeter.sources.reference import ordered_rules

# Stage names of the rule table, in the order they run.
STAGES = [
    "contractions",
    "punctuation_masks",
    "acronyms",
    "abbreviations",
    "punctuation_spacing",
    "negation",
    "false_hits",
    "proper_nouns",
]


def normalize_whitespace(rows: DataFrame, text: str = "text", out: str = "text_out") -> DataFrame:
    """Collapse white space runs to one space and trim."""
    return rows.withColumn(out, T.normalize_whitespace(text))


def rewrite_corpus(rows: DataFrame, rules: DataFrame, text: str = "text", out: str = "text_out") -> DataFrame:
    """Apply every stage of a rule table to ``text``."""
    return R.rewrite_frame(rows, text, out, ordered_rules(rules))


def rewrite_stage(rows: DataFrame, rules: DataFrame, stage: str, text: str = "text", out: str = "text_out") -> DataFrame:
    """Apply one named stage of a rule table (pad, rules in order, trim)."""
    return R.stage_frame(rows, text, out, ordered_rules(rules, stage))


def expand_contractions(rows, rules, text="text", out="text_out"):
    """Expand n't, 'll, 're, 've, 'm and 'd into full words."""
    return rewrite_stage(rows, rules, "contractions", text, out)


def mask_by_punctuation(rows, rules, text="text", out="text_out"):
    """Mask fillers and hyphen compounds that need the original punctuation."""
    return rewrite_stage(rows, rules, "punctuation_masks", text, out)


def collapse_acronyms(rows, rules, text="text", out="text_out"):
    """Remove the full stops inside capital acronyms."""
    return rewrite_stage(rows, rules, "acronyms", text, out)


def strip_abbreviations(rows, rules, text="text", out="text_out"):
    """Remove full stops from titles, months, Latin abbreviations, times and initials."""
    return rewrite_stage(rows, rules, "abbreviations", text, out)


def space_punctuation(rows, rules, text="text", out="text_out"):
    """Put spaces around punctuation so that it becomes separate tokens."""
    return rewrite_stage(rows, rules, "punctuation_spacing", text, out)


def normalize_negation(rows, rules, text="text", out="text_out"):
    """Turn negators into 'not' next to the negated word."""
    return rewrite_stage(rows, rules, "negation", text, out)


def mask_false_hits(rows, rules, text="text", out="text_out"):
    """Mask sentiment words in neutral phrases and standardise idioms."""
    return rewrite_stage(rows, rules, "false_hits", text, out)


def mark_proper_nouns(rows, rules, text="text", out="text_out"):
    """Mark capitalised words after a lowercase word, comma or bracket as names."""
    return rewrite_stage(rows, rules, "proper_nouns", text, out)


def rule_hit_counts(sentences: DataFrame, rules: DataFrame, text: str = "body") -> DataFrame:
    """Per rule: sentences it changed and distinct articles among them; silent rules show 0."""
    ordered = ordered_rules(rules)
    hits = (
        R.rewrite_hits_frame(sentences.select("doc_id", text), text, "_state", ordered)
        .select("doc_id", F.explode(F.array_distinct("_state.hits")).alias("rule_id"))
        # Two steps, so that a rule firing everywhere is reduced inside each task
        # rather than gathering all of its articles in one place.
        .groupBy("rule_id", "doc_id")
        .agg(F.count("*").alias("n"))
        .groupBy("rule_id")
        .agg(
            F.sum("n").cast("bigint").alias("sentences_changed"),
            F.count("*").cast("bigint").alias("documents_changed"),
        )
    )
    return (
        rules.select("rule_id", "stage", "position")
        .join(hits, "rule_id", "left")
        .fillna(0, subset=["sentences_changed", "documents_changed"])
    )
