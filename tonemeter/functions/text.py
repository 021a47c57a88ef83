"""Column expressions for splitting, cleaning and tokenising text.

Every function here returns a ``Column`` built from Spark SQL built-ins, so the
work runs inside the JVM (mostly inside whole-stage codegen) and never needs a
Python worker. Regular expressions are Java regular expressions; ``(?U)`` turns
on Unicode character classes so that ``\\s`` also covers the no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a word: Unicode letters, combining marks, decimal digits and '_'.
WORD_CHARS = r"\p{L}\p{M}\p{Nd}_"
# A word is a run of word characters, possibly joined to further runs by one
# straight or curly apostrophe ("don't", "man's").
WORD_PATTERN = rf"[{WORD_CHARS}]+(?:['’][{WORD_CHARS}]+)*"
# A token of a prepared sentence: a word, or any other single non-space character.
TOKEN_PATTERN = rf"(?U){WORD_PATTERN}|\S"
# Closing quotes and brackets that may follow a sentence terminator.
CLOSERS = "'\"’”‘“)\\]»"
# Separator used internally between sentences; whitespace is collapsed first,
# so no newline can remain in the text when it is inserted.
_BREAK = "\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound to ``value``, computed once.

    Inside higher-order functions an outer expression is evaluated again on
    every call of the lambda; binding it to a lambda variable first keeps the
    work linear.
    """
    return F.transform(F.array(value), body)[0]


def has_content(text: Column | str) -> Column:
    """True when the text holds at least one character that is not Unicode white space."""
    return _col(text).rlike(r"(?U)\S")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace every run of Unicode white space by one ASCII space (no trimming).

    The expression passes over single spaces, which most runs are.
    """
    return F.regexp_replace(_col(text), r"(?U)\s(?:(?<! )\s*+|\s++)", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse white space runs to one space and strip the ends."""
    return F.trim(collapse_whitespace(text))


def split_sentences_regex(text: Column | str) -> Column:
    """Split at every run of white space that directly follows '.', '?' or '!'.

    Pieces keep their case, terminators and inner white space. A text without
    visible characters gives an empty array, and the empty piece left behind by
    trailing white space is dropped.
    """
    t = _col(text)
    pieces = F.split(t, r"(?U)(?<=[.?!])\s+")
    # The split is bound once: a lambda body that named the split expression
    # would evaluate it again for every piece.
    kept = bind(pieces, lambda arr: F.filter(arr, lambda p, i: (p != F.lit("")) | (i < F.size(arr) - 1)))
    return F.when(has_content(t), kept).otherwise(F.array().cast("array<string>"))


def split_sentences_boundary(text: Column | str) -> Column:
    """Split at sentence boundaries and lowercase the sentences.

    White space is collapsed to single spaces. A boundary is the space after a
    run of '.', '?' or '!' and any closing quotes or brackets, except after a
    single full stop followed by a lowercase letter ("Dr. lee", "approx. five").
    Sentences are trimmed, empty ones dropped, the rest lowercased.
    """
    # Either the last terminator isn't a single full stop, or no lowercase letter follows.
    boundary = rf"[.?!](?:(?<=[?!]|[.?!]\.)[{CLOSERS}]*+ |[{CLOSERS}]*+ (?!\p{{Ll}}))"
    pieces = F.split(F.regexp_replace(collapse_whitespace(text), boundary, "$0" + _BREAK), _BREAK)
    cleaned = F.transform(pieces, lambda p: F.lower(F.trim(p)))
    return F.filter(cleaned, lambda p: p != F.lit(""))


def clean_for_words(text: Column | str) -> Column:
    """Lowercase and delete every '!', '.' and ',' without inserting anything."""
    return F.translate(F.lower(_col(text)), "!.,", "")


def words(text: Column | str) -> Column:
    """Array of the words of a text, in order, as they are written."""
    return F.regexp_extract_all(_col(text), F.lit("(?U)" + WORD_PATTERN), F.lit(0))


def tokens(text: Column | str) -> Column:
    """Array of tokens: words, and every other single non-space character."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0))


def count_pieces(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(text), F.lit(r"(?U)\S+")).cast("bigint")


def contains_any_lower(text: Column | str, keywords: list[str]) -> Column:
    """True when the lowercase text contains the lowercase form of any keyword.

    The text is lowercased once and bound, then tested against each keyword.
    """
    if not keywords:
        return F.lit(False)
    return bind(F.lower(_col(text)), lambda low: _contains_any(low, keywords))


def _contains_any(low: Column, keywords: list[str]) -> Column:
    lowered = F.array(*[F.lower(F.lit(kw)) for kw in dict.fromkeys(keywords)])
    return F.exists(lowered, lambda kw: F.contains(low, kw))


def word_start_pattern(keywords: list[str]) -> str | None:
    """Java regex matching any keyword at the start of a word, ignoring case.

    A keyword starts a word at the start of the text or right after a character
    that is not a letter, mark, digit or '_'. Keywords are quoted literally and
    matched against the lowercased text, so callers must lowercase the text.
    """
    if not keywords:
        return None
    quoted = "|".join(r"\Q" + kw + r"\E" for kw in keywords)
    return rf"(?:^|(?<=[^{WORD_CHARS}]))(?:{quoted})"


def starts_word(low: Column, keywords: list[str]) -> Column:
    """True when a lowercase keyword starts a word of a lowercase text.

    The regular expression is only searched for in texts that contain a keyword somewhere.
    """
    if not keywords:
        return F.lit(False)
    return _contains_any(low, keywords) & low.rlike(word_start_pattern(keywords))


def starts_word_lower(text: Column | str, keywords: list[str]) -> Column:
    """True when a keyword starts a word of the text, both sides lowercased."""
    if not keywords:
        return F.lit(False)
    return bind(F.lower(_col(text)), lambda low: starts_word(low, [kw.lower() for kw in keywords]))
