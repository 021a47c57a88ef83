"""Dictionary patterns with wildcards anywhere in a word.

``*`` stands for any number of characters, ``?`` for exactly one. Testing every token against every
pattern would be a nested loop, so both sides get keys that can only match where they are equal:

* a word that starts or ends with letters (``un*ed``, ``*ful``) has up to ``ANCHOR`` of these letters from
  both ends as its key, and a token has its own ends of the same lengths;
* a word with letters in the middle only (``*migr*``) has the first of these as its key, and a token has
  every run of that length.

Keys are joined for the distinct tokens of the corpus, not for their occurrences, and each candidate is then
tested with ``LIKE``. The occurrences of a frequent token are dealt to several tasks (``join_spread``). Phrases are matched word by word; where all words of a pattern meet at the right
places, there is a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most characters of either end, or of the middle, in a key.
ANCHOR = 4

#: Number of tasks that share the occurrences of one token.
SPREAD = 32


def has_wildcard(pattern: str) -> Column:
    """True for patterns with a wildcard other than the ``*`` at the end of a stem."""
    return F.col(pattern).rlike(r"\?|\*[^ ]|(^| )\*( |$)")


def _shape_and_key(word: Column) -> Column:
    """The lengths taken from start, end and middle of a pattern word, and its key."""
    pieces = F.split(word, r"[*?]+")
    start, end = F.substring(F.element_at(pieces, 1), 1, ANCHOR), F.right(F.element_at(pieces, -1), F.lit(ANCHOR))
    middle = F.substring(F.array_sort(pieces, lambda a, b: F.length(b) - F.length(a))[0], 1, ANCHOR)
    plain, ends = ~word.rlike(r"[*?]"), (start != "") | (end != "")
    shape = lambda a, b, c: F.struct(F.length(a).alias("start"), F.length(b).alias("end"), F.length(c).alias("middle"))
    none = F.lit("")
    return F.struct(
        F.when(plain, F.struct(F.lit(-1).alias("start"), F.lit(0).alias("end"), F.lit(0).alias("middle")))
        .when(ends, shape(start, end, none)).otherwise(shape(none, none, middle)).alias("shape"),
        F.when(plain, word).when(ends, F.concat(start, F.lit("\n"), end)).otherwise(middle).alias("key"),
    )


def _token_keys(token: Column, start: int, end: int, middle: int) -> Column:
    """All keys of a token for one shape."""
    if start < 0:
        return F.array(token)
    if middle:
        last = F.length(token) - (middle - 1)
        runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda n: F.substring(token, n, F.lit(middle)))
        return F.array_distinct(runs)
    if start or end:
        return F.array(F.concat(F.substring(token, 1, start), F.lit("\n"), F.right(token, F.lit(end))))
    return F.array(F.lit(""))


def _with_shape(keys: Column, start: int, end: int, middle: int) -> Column:
    shape = [F.lit(start).alias("start"), F.lit(end).alias("end"), F.lit(middle).alias("middle")]
    return F.transform(keys, lambda key: F.struct(*shape, key.alias("key")))


def matching_tokens(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """``(token, word)`` for each distinct lowercase token and pattern word that match."""
    like = F.translate(F.regexp_replace("word", r"([\\%_])", r"\\$1"), "*?", "%_")
    keyed = words.select("word", like.alias("_like"), _shape_and_key(F.col("word")).alias("k")).select("word", "_like", "k.shape.*", "k.key")
    shapes = keyed.select("start", "end", "middle").distinct().collect()  # at most a few dozen, whatever the dictionary
    if not shapes:
        return tokens.select("token", F.lit("").alias("word")).limit(0)
    keys = F.flatten(F.array(*[_with_shape(_token_keys(F.col("token"), *shape), *shape) for shape in shapes]))
    candidates = tokens.select("token", F.explode(keys).alias("k")).select("token", "k.*")
    return candidates.join(keyed, ["start", "end", "middle", "key"]).where(F.expr("token LIKE _like")).select("token", "word")


def join_spread(rows: DataFrame, table: DataFrame, on: str, by: str) -> DataFrame:
    """Join many rows with a small table on column ``on``; rows with the same value are dealt out by the whole number ``by``."""
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    return rows.withColumn("_share", F.pmod(by, F.lit(SPREAD))).join(table.withColumn("_share", shares), [on, "_share"]).drop("_share")


def wildcard_matches(token_rows: DataFrame, dictionary: DataFrame, key: list[str], tokens: str = "tokens") -> DataFrame:
    """Distinct ``(*key, start_token, end_token, category)``: every span of tokens that matches a pattern, ignoring case.

    ``dictionary`` has ``category`` and ``pattern``, one or more words separated by single spaces. Null or
    empty patterns match nothing.
    """
    patterns = dictionary.select("category", F.lower("pattern").alias("pattern")).where("pattern <> ''").distinct()
    parts = F.split("pattern", " ")
    words = patterns.select("pattern").distinct().select("pattern", F.size(parts).alias("n_words"), F.posexplode(parts).alias("place", "word"))
    found = token_rows.select(*key, F.posexplode(tokens).alias("_p", "_t"))
    found = found.select(*key, (F.col("_p") + 1).cast("int").alias("position"), F.lower("_t").alias("token"))
    fitting = matching_tokens(found.select("token").distinct(), words.select("word").distinct()).join(words, "word")
    # Single words get their categories before they meet the text, so patterns of one category add no rows.
    single = fitting.where("n_words = 1").join(patterns, "pattern").select("token", "category").distinct()
    place = F.col("position")
    single = join_spread(found, single, "token", "position").select(*key, place.alias("start_token"), place.alias("end_token"), "category")
    parts_found = join_spread(found, fitting.where("n_words > 1").select("token", "pattern", "n_words", "place"), "token", "position")
    start = (place - F.col("place")).alias("start_token")
    phrases = parts_found.groupBy(*key, start, "pattern", "n_words").agg(F.count("*").alias("_met")).where("_met = n_words")
    end = (F.col("start_token") + F.col("n_words") - 1).cast("int").alias("end_token")
    return single.union(phrases.join(patterns, "pattern").select(*key, "start_token", end, "category")).distinct()
