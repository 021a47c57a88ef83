"""Mix sources to target weights with Pareto order sampling.

Each source gets a share of all words by its weight, but no more than a fixed multiple of what it
has. A document is then due ``target / source size`` copies. The whole part is certain; the rest is
drawn: every document gets a random number U from its id, is ranked by the odds of U divided by the
odds of its inclusion probability, and the first ones up to a fixed number are taken. Documents are
drawn within classes of similar size, largest first, with a probability proportional to their size, so
longer texts aren't lost to chance. What rounding leaves over in one class is made up in the next, so
the words drawn come close to the words due.

The cut in a ranking is found from counts per score bin, then inside one bin. No task sorts a source
or class as a whole, and applying the cuts to documents needs no shuffle of their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BINS = 1024


def word_count(text: str = "text") -> Column:
    """Number of words in a text; null has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def _size_class(size: Column) -> Column:
    """Four classes for each doubling of the size; documents without words get none."""
    return F.when(size > 0, F.floor(4 * F.log2(size.cast("double"))).cast("int"))


def _probability(rate: Column) -> Column:
    """A document's chance to be drawn: its size times the draws for each word of its class."""
    return F.least(rate * F.col("size"), F.lit(1.0))


def _score(probability: Column, doc_id: str, seed: int) -> Column:
    """Odds of the document's random number over the odds of its inclusion probability, mapped from 0..inf to 0..1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11).cast("double")
    random = (bits + 0.5) / float(1 << 53)
    against = random / (1 - random) * (1 - probability)
    return against / (against + probability)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, take the weights in
    turn. A source whose share exceeds ``most`` times its size stops there, and the excess goes to the
    others by weight. With the sources ordered by the level at which they stop, running sums give the
    common level directly.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    shares = totals.withColumn("weight", F.get(cycle, place % len(weights))).withColumn(
        "stop", most * F.col("source_size") / F.col("weight")
    )
    order = Window.orderBy("stop", F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    levels = shares.withColumn(
        "level", (F.sum("source_size").over(every) - stopped) / F.sum("weight").over(after)
    )
    level = F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(every)
    cap = (most * F.col("source_size")).cast("double")
    return levels.select("source", "source_size", F.least(F.coalesce(level * F.col("weight"), cap), cap).alias("target"))


def _draws(classes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size class of one source to draw, largest class first."""
    classes = classes.sort_values("size_class", ascending=False)
    due, draws = 0.0, []
    for row in classes.itertuples():
        due += row.rest * row.words
        mean = row.squares / row.words  # of a draw, as larger documents are drawn more often
        draws.append(min(max(round(due / mean), 0), row.documents))
        due -= draws[-1] * mean
    return classes.assign(draws=draws)[["source", "size_class", "whole", "documents", "words", "draws"]]


def mixing_plan(documents: DataFrame, space: Workspace, seed: int = 0, **options) -> DataFrame:
    """One row for each source and size class: the copies that are certain, and the score up to which one more is due.

    ``documents`` has ``doc_id``, ``source`` and ``size``. The result is small: at most about 130
    classes for each source.
    """
    sizes = space.save(documents.select("doc_id", "source", "size", _size_class(F.col("size")).alias("size_class")), "sizes")
    targets = space.save(source_targets(sizes, **options), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    classes = (
        sizes.where("size > 0")
        .groupBy("source", "size_class")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("words"), F.sum(F.col("size").cast("double") ** 2).alias("squares"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "size_class", "documents", "words", "squares", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("rest"))
    )
    draws = space.save(
        classes.groupBy("source").applyInPandas(
            _draws, "source string, size_class int, whole long, documents long, words long, draws long"
        ),
        "draws",
    )
    rate = F.col("draws") / F.col("words")
    scored = _by_class(sizes, draws).where("draws > 0 AND draws < documents").select(
        "source", "size_class", "draws", _score(_probability(rate), "doc_id", seed).alias("score")
    )
    bins = scored.groupBy("source", "size_class", "draws", F.floor(F.col("score") * BINS).alias("bin")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("source", "size_class").orderBy("bin")
    cut = bins.withColumn("left", F.col("draws") - F.sum("n").over(upto) + F.col("n")).where("left > 0 AND left <= n")
    cut = space.save(cut.select("source", "size_class", "bin", "left"), "bins")
    inside = _by_class(scored, cut).where(F.floor(F.col("score") * BINS) == F.col("bin"))
    place = F.row_number().over(Window.partitionBy("source", "size_class").orderBy("score"))
    last = inside.withColumn("place", place).where("place = left").select("source", "size_class", F.col("score").alias("cut"))
    plan = _by_class(draws, last, "left").withColumn(
        "cut", F.when(F.col("draws") == 0, -1.0).when(F.col("draws") == F.col("documents"), 2.0).otherwise(F.col("cut"))
    )
    plan = plan.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "right")
    return space.save(
        plan.select(F.col("_source").alias("source"), "size_class", "whole", rate.alias("rate"), "cut", "source_size", "target"),
        "plan",
    )


def _by_class(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source and size class, where a missing source equals a missing source."""
    right = right.select(
        F.col("source").alias("_source"), F.col("size_class").alias("_class"),
        *[c for c in right.columns if c not in (*left.columns, "source", "size_class")],
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size_class") == F.col("_class"))
    return left.join(right, same, how).drop("_source", "_class")


def with_copies(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` to documents that have ``doc_id``, ``source`` and ``size``. Documents without words get 0."""
    cuts = plan.where("size_class IS NOT NULL").select(
        F.col("source").alias("_source"), F.col("size_class").alias("_class"),
        F.col("whole").alias("_whole"), F.col("rate").alias("_rate"), F.col("cut").alias("_cut"),
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (_size_class(F.col("size")) == F.col("_class"))
    drawn = F.col("_cut") >= _score(_probability(F.col("_rate")), "doc_id", seed)
    copies = F.coalesce(F.col("_whole") + drawn.cast("long"), F.lit(0)).cast("long")
    return documents.join(cuts, same, "left").withColumn("copies", copies).drop(*cuts.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target.

    A null text has size 0; a null source is a source of its own. Equal ids with equal sizes share
    one random number and are taken together.
    """
    space = Workspace(spark, "mixing")
    documents = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    documents = space.save(documents, "documents")
    plan = mixing_plan(documents, space)
    targets = plan.select(F.col("source").alias("_source"), "source_size", "target").distinct()
    taken = with_copies(documents, plan).join(targets, F.col("source").eqNullSafe(F.col("_source")))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mix_documents(documents: DataFrame, space: Workspace) -> DataFrame:
    """The mix itself: each document as many times as it is due, with its own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    sized = documents.select(row, "doc_id", "source", word_count().alias("size"))
    plan = mixing_plan(sized.select("doc_id", "source", "size"), space)
    copies = with_copies(sized, plan).where("copies > 0")
    return copies.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
