"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A text's shingles are its runs of five words. Every shingle hash below a fixed fraction of the hash
range is kept, however long the text is. So two sketches can be merged by a plain union, and a short
text's containment in a much longer one can be estimated, which sketches of fixed size cannot do.

Everything is built from column functions. A null text counts as empty; an empty text has an empty
sketch. If no hash of a text falls below the limit, its smallest one stands in, so that short texts
with different words stay apart and equal ones stay equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.llm.shared import read_table

WHITE = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
#: One shingle hash in so many is kept.
SCALE = 8
SHINGLE = 5


def _own(columns: list[str]) -> str:
    """A beginning for names of helper columns that none of ``columns`` has."""
    return "_" * (1 + max((len(name) - len(name.lstrip("_")) for name in columns), default=0))


def add_sketch(rows: DataFrame, text: str, sketch: str, scale: int = SCALE) -> DataFrame:
    """Add the sorted sketch of column ``text`` as an array of longs. Other columns stay."""
    own = _own([*rows.columns, sketch])
    kept = [F.col(f"`{c}`") for c in rows.columns if c != sketch]
    trimmed = rows.select(*kept, F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE)).alias(f"{own}text"))
    words = trimmed.select(*kept, F.split(f"{own}text", BETWEEN_WORDS).alias(f"{own}words"), (F.col(f"{own}text") != "").alias(f"{own}some"))
    hashed = words.select(*kept, f"{own}some", F.transform(f"{own}words", lambda w: F.xxhash64(w)).alias(f"{own}1"))
    for source, other, target, step in (("1", "1", "2", 1), ("2", "2", "4", 2), ("4", "1", "5", SHINGLE - 1)):
        hashed = hashed.withColumn(own + target, _joined(own + source, own + other, step))
    count = F.size(f"{own}1")
    shingles = F.when(count >= SHINGLE, F.slice(f"{own}5", F.lit(1), F.greatest(count - (SHINGLE - 1), F.lit(1)))).otherwise(
        F.when(F.col(f"{own}some"), F.array(F.xxhash64(f"{own}1"))).otherwise(F.array().cast("array<bigint>"))
    )
    hashed = hashed.select(*kept, shingles.alias(f"{own}all"))
    limit = 2**64 // scale
    low = hashed.select(*kept, f"{own}all", F.filter(f"{own}all", lambda h: (h >= 0) & (h < limit)).alias(f"{own}low"))
    smallest = F.slice(F.array_sort(f"{own}all"), 1, 1)
    return low.select(
        *kept, F.when(F.size(f"{own}low") > 0, F.array_sort(F.array_distinct(f"{own}low"))).otherwise(smallest).alias(sketch)
    )


def _joined(hashes: str, others: str, step: int) -> Column:
    """Hash of each element of ``hashes`` together with the element of ``others`` that is ``step`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(others), i + step)))


def resemblance(left: str, right: str) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 for two empty texts."""
    both = F.size(F.array_intersect(left, right))
    total = F.size(left) + F.size(right) - both
    return F.when(total > 0, both / total).otherwise(1.0)


def containment(inner: str, outer: str) -> Column:
    """Estimated share of the shingles of one text that another has; 1 for an empty text."""
    return F.when(F.size(inner) > 0, F.size(F.array_intersect(inner, outer)) / F.size(inner)).otherwise(1.0)


def as_string(sketch: str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next_row(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row in descending order of ``key``; the last row gets those of the first.

    ``columns`` maps the new names to the columns they are taken from. The rows are dealt into ranges
    of the key, each up to a key that occurs. That largest row also goes to the range above, where it
    follows the smallest one, so every range is handled on its own and no task sees the whole order.
    Null keys come last; equal keys follow one another in the order of the copied columns. Where all
    keys are null there is no order, and nothing follows the last row.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = _constant([step / ranges for step in range(1, ranges)], "double")
    found = rows.agg(F.percentile_approx(key, steps, F.lit(20 * ranges)).alias("steps"), F.max(key).alias("first")).first()
    bounds = sorted(set(found["steps"] or [found["first"] or 0]))
    table, own = _constant(bounds, "bigint"), _own(rows.columns)
    number = F.coalesce(F.col(key), F.lit(bounds[0]))
    # How many bounds are below the key, by halving steps: a few for each row, however many ranges there are.
    halves = F.array(*[F.lit(1 << n) for n in reversed(range(len(bounds).bit_length()))])
    below = F.aggregate(halves, F.lit(0), lambda n, step: n + F.when(F.get(table, n + step - 1) < number, step).otherwise(0))

    def place(number: Column, copy: bool, turn: int) -> Column:
        return F.struct(number.alias("range"), F.lit(copy).alias("copy"), F.lit(turn).alias("turn"))

    rows_below = rows.withColumn(f"{own}below", below)
    below = F.col(f"{own}below")
    places = F.array(
        place(below, False, 0),
        F.when(F.get(table, below) == F.col(key), place(below + 1, True, 0)),
        F.when(F.col(key) == found["first"], place(F.lit(0), True, 1)),
    )
    dealt = rows_below.withColumn(f"{own}place", F.explode(F.filter(places, lambda p: p.isNotNull())))
    order = Window.partitionBy(f"{own}place.range").orderBy(f"{own}place.turn", F.desc_nulls_last(key), *columns.values())
    following = {new: F.lead(old).over(order) for new, old in columns.items()}
    return dealt.withColumns(following).where(~F.col(f"{own}place.copy")).drop(f"{own}place", f"{own}below")


def _constant(values: list, kind: str) -> Column:
    """An array of numbers that is one constant of the plan."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and the same text with its second half replaced by the start of the next document.

    The next document is the one with the next smaller id. ``near_edited`` and ``near_next`` compare the
    document's fingerprint with those two.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = add_sketch(documents, "text", "sketch")
    pairs = with_next_row(sketched, "doc_id", {"next_text": "text", "next_sketch": "sketch"})
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    changed = pairs.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    return add_sketch(changed, "edited", "edited_sketch").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_string("sketch").alias("fingerprint"),
        as_string("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        F.coalesce(resemblance("sketch", "next_sketch"), F.lit(0.0)).alias("near_next"),
    )
