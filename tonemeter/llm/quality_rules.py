"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied afterwards.

``quality_ledger`` measures each text and sets one bit of ``failures`` for each rule that the text
breaks. A policy is a bit mask of the rules that reject; applying another policy, or asking what one
rule costs (``policy_ablation``), reads only the narrow ledger and never the texts.

Everything is built from column functions. A null text counts as empty, which breaks ``few_words``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.shared import read_table

WHITE = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_echoes",
)


@dataclass(frozen=True)
class Rule:
    """A rule's place in the bit mask, its name, and the condition on the measures that breaks it."""

    bit: int
    name: str
    broken: str


#: Bits are never reused: a stored ledger stays readable when rules are added.
RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > 3 * n_words"),
    Rule(3, "repeated_lines", "n_lines > 1 AND 100 * n_dup_lines > 60 * n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule(5, "shouting", "10 * n_upper > 5 * word_chars"),
    Rule(6, "echoed_words", "10 * n_echoes > 5 * n_words"),
)


def mask_of(*names: str) -> int:
    """The bit mask of the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in set(names))


#: Published policies. A change of rules gets a new version; old versions stay as they are.
POLICIES = {
    "length-and-repeats-1": mask_of("few_words", "repeated_passages"),
    "prose-1": mask_of(*(rule.name for rule in RULES)),
}


def _joined(hashes: str, step: int) -> Column:
    """Hash of each element together with the one ``step`` places on: doubles the words that a hash covers."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + step)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` has the hash of each window in order.

    Equal windows are neighbours once sorted, so the cost is that of a sort, not of comparing pairs.
    """
    ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def places(pairs: Column) -> Column:
        def same(pair: Column, k: Column) -> Column:
            return pair["w"].eqNullSafe(F.get(pairs, k)["w"])

        found = F.filter(pairs, lambda pair, k: same(pair, k + 1) | same(pair, k - 1))
        return F.array_sort(F.transform(found, lambda pair: pair["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    bound = F.transform(F.transform(F.array(ordered), places), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bound[0]).otherwise(F.lit(0).cast("long"))


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the measures of each whole text; other columns stay.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an earlier line,
    ``n_repeat_words`` the words inside 8-word windows that the text holds twice or more, ``n_echoes``
    the words equal to the word before.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c != text and c not in MEASURES]
    body = documents.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    trimmed = body.withColumn("_trimmed", F.btrim("_text", F.lit(WHITE)))
    no_words = F.array().cast("array<string>")
    split = trimmed.select(
        *kept,
        "_text",
        F.when(F.col("_trimmed") == "", no_words).otherwise(F.split("_trimmed", BETWEEN_WORDS)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("_lines"),
    )
    hashed = split.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    for source, target, step in (("_one", "_two", 1), ("_two", "_four", 2), ("_four", "_eight", 4)):
        hashed = hashed.withColumn(target, _joined(source, step))
    # A filter on the result would be moved below these steps and repeat them all for every word. Spark
    # moves none past a value that depends on the row's place.
    n_words = F.when(F.monotonically_increasing_id() >= 0, F.size("_words").cast("long"))
    windows = F.slice("_eight", F.lit(1), F.greatest(F.size("_eight") - (WINDOW - 1), F.lit(0)))
    return hashed.withColumn("_windows", windows).select(
        *kept,
        n_words.alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_windows")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("long").alias("n_upper"),
        F.size(F.filter("_one", lambda h, i: h == F.get("_one", i - 1))).cast("long").alias("n_echoes"),
    )


def quality_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Measures and ``failures``, the bit mask of broken rules, for each text. Repeated rows stay repeated."""
    bits = [F.when(F.expr(rule.broken), F.lit(1 << rule.bit)).otherwise(0).cast("long") for rule in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure_texts(documents, text).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """True where a ledger row breaks no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(POLICIES[policy])) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: texts that break it, and texts that only it rejects.

    The ledger is first counted by failure mask, of which there are few, so the rules read counts.
    """
    mask = POLICIES[policy]
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("broken")).agg(F.count("*").alias("texts"))
    rules = F.array(*[
        F.struct(F.lit(rule.name).alias("name"), F.lit(1 << rule.bit).cast("long").alias("bit"))
        for rule in RULES if mask >> rule.bit & 1
    ])
    each = counts.select("broken", "texts", F.explode(rules).alias("rule"))
    breaks = F.col("broken").bitwiseAND(F.col("rule.bit")) != 0
    return each.groupBy(F.col("rule.name").alias("rule")).agg(
        F.coalesce(F.sum(F.when(breaks, F.col("texts"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("broken") == F.col("rule.bit"), F.col("texts"))), F.lit(0)).alias("rejected_alone"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of ``documents`` with the verdicts of both policies."""
    ledger = quality_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *MEASURES[:5],
        (~passes("length-and-repeats-1")).alias("base_failed"),
        passes("prose-1").alias("kept"),
        "failures",
        *MEASURES[5:],
    )


def keep_good_documents(documents: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The rows whose text passes the policy, with their own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    ledger = quality_ledger(documents.select(row, F.col("text").alias("text")))
    return ledger.where(passes(policy)).select("_row.*")
