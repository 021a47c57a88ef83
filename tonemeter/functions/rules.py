"""Turn an ordered rule table into one Spark column expression.

A rule replaces every match of its Java regular expression by its replacement
(``$n`` is group n). A rule with a guard changes nothing unless the current text
contains the guard, ignoring case. Before each stage white space is collapsed
and one space is padded at each end; after the stage the ends are trimmed.

Each rule becomes a ``regexp_replace`` with a literal pattern, so its regular
expression is compiled once per task rather than once per row. Searching a text
for a regular expression costs far more than looking for a fixed string, and
most rules match in few texts. So a rule is only run where the text has its
guard and one of the strings that each of its matches contains
(``needed_strings``). The text is carried together with its lowercase form for
these tests, and both are bound once for each rule through a one-element
``transform``, which keeps the expression tree linear in the number of rules.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemeter.functions.text import bind, collapse_whitespace
from tonemeter.sources.reference import Rule, stages


_bind = bind

# The parts of a regular expression that ``needed_strings`` knows, each with the quantifier behind it.
_SET = r"\[(?:\\.|[^\[\]\\&])+\]"
_PART = re.compile(
    rf"""(?: (?P<edge>\\b)
    | (?P<plain>\\[^A-Za-z0-9] | [^\\\[\](){{}}?*+|.^$])
    | \[(?P<chars>[^\^\[\]\\&-][^\[\]\\&-]*)\]
    | \((?P<words>[^\\\[\](){{}}?*+.^$]+)\)
    | (?P<capital>\[A-Z\] | \(\[A-Z\]\))
    | (?P<other>\\[sSdDwW] | [.^$] | {_SET} | \((?!\?[A-Za-z-])(?:\\[^QE] | {_SET} | [^\\\[\]()])*\))
    | (?P<or>\|) ) (?P<times>(?:[?*+]|\{{\d*,?\d*\}})[?+]?)?""",
    re.VERBOSE,
)
_MOST_STRINGS = 12


def needed_strings(pattern: str) -> tuple[list[str], bool]:
    """Strings of which every match of a Java regular expression contains one, and whether it contains a capital A-Z.

    Upper and lower case are told apart unless the pattern starts with ``(?i)``. No strings: nothing is known.
    """
    ignore_case = pattern.startswith("(?i)")
    place, found, capitals = 4 * ignore_case, [], []
    best, run, capital = [""], [""], False
    while place <= len(pattern):
        part = _PART.match(pattern, place)
        if place < len(pattern) and part is None:
            return [], False  # a construct that isn't known here
        kind = part and next(k for k, v in part.groupdict().items() if v is not None)
        if part is None or kind == "or":
            if part and part["times"]:
                return [], False
            found, capitals = found + max(best, run, key=lambda x: min(map(len, x))), [*capitals, capital]
            if part is None:
                break
            best, run, capital, place = [""], [""], False, part.end()
            continue
        place, times = part.end(), part["times"] or ""
        options = {"edge": [""], "plain": [(part["plain"] or "")[-1:]], "chars": list(part["chars"] or ""), "words": (part["words"] or "").split("|")}.get(kind)
        # Lowercase forms of other letters can depend on their neighbours.
        if options and ignore_case and any(c.lower() != c.upper() and not c.isascii() for option in options for c in option):
            options = None
        optional = times[:1] in ("?", "*", "{")
        if options and not optional and len(run) * len(options) <= _MOST_STRINGS:
            run = [a + b for a in run for b in options]
        else:
            options = None
        capital = capital or (kind == "capital" and not optional and not ignore_case)
        if options is None or times:
            best, run = max(best, run, key=lambda x: min(map(len, x))), [""]
    return ([] if "" in found else list(dict.fromkeys(x.lower() if ignore_case else x for x in found))), all(capitals)


def _state(text: Column) -> Column:
    """A text with its lowercase form."""
    return _bind(text, lambda x: F.struct(x.alias("text"), F.lower(x).alias("low")))


def _can_match(s: Column, rule: Rule) -> Column:
    """False only where a rule can't change the text of a state."""
    strings, capital = needed_strings(rule.pattern)
    where = s["low"] if rule.pattern.startswith("(?i)") else s["text"]
    tests = [] if rule.guard is None else [s["low"].contains(F.lower(F.lit(rule.guard)))]
    tests += [s["text"] != s["low"]] if capital else []
    tests += [reduce(or_, [where.contains(F.lit(x)) for x in strings])] if strings else []
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _apply_rule(state: Column, rule: Rule) -> Column:
    """One rule applied to a state, honouring its guard."""
    def replaced(s: Column) -> Column:
        return _state(F.regexp_replace(s["text"], F.lit(rule.pattern), F.lit(rule.replacement)))

    return _bind(state, lambda s: F.when(_can_match(s, rule), replaced(s)).otherwise(s))


def _pad(text: Column, collapsed: bool = False) -> Column:
    """Collapse white space and add one space at each end, as every stage expects.

    ``collapsed`` tells that single spaces and runs of them are the text's only white space.
    """
    if collapsed:
        text = _bind(text, lambda x: F.when(x.contains("  "), collapse_whitespace(x)).otherwise(x))
    else:
        text = collapse_whitespace(text)
    return F.concat(F.lit(" "), text, F.lit(" "))


def _adds_no_other_space(rules: list[Rule]) -> bool:
    return not any(re.search(r"[^\S ]", r.replacement) for r in rules)


# Rules per projection. Every rule nests one lambda, and Spark's analyzer
# resolves one nesting level per pass, so long rule lists are applied through
# successive projections that Catalyst later collapses into one.
RULES_PER_PROJECTION = 4


def _chunks(items: list, size: int) -> list[list]:
    return [items[i:i + size] for i in range(0, len(items), size)]


def _apply_rules(df: DataFrame, state: str, rules: list[Rule], where: Column | None = None) -> DataFrame:
    """Apply rules in order to a column of states, in the rows that fulfil ``where``."""
    for chunk in _chunks(rules, RULES_PER_PROJECTION):
        changed = lambda s: reduce(_apply_rule, chunk, s)
        cur = F.col(state)
        df = df.withColumn(state, changed(cur) if where is None else _bind(cur, lambda s: F.when(where, changed(s)).otherwise(s)))
    return df


def rewrite_frame(df: DataFrame, text: str, out: str, rules: list[Rule]) -> DataFrame:
    """Add column ``out``: ``text`` rewritten by all stages of an ordered rule list.

    With no rules the text is only collapsed and trimmed.
    """
    tmp = "__rewrite"
    if not rules:
        return df.withColumn(out, F.trim(collapse_whitespace(F.col(text))))
    df, collapsed = df.withColumn(tmp, F.col(text)), False
    for stage_rules in stages(rules):
        df = _apply_rules(df.withColumn(tmp, _state(_pad(F.col(tmp), collapsed))), tmp, stage_rules)
        df = df.withColumn(tmp, F.trim(F.col(tmp)["text"]))
        collapsed = _adds_no_other_space(stage_rules)
    return df.withColumn(out, F.col(tmp)).drop(tmp)


def stage_names(rules: list[Rule]) -> list[tuple[int, str]]:
    """The distinct stages of an ordered rule list, as ``(stage_no, stage)``."""
    return list(dict.fromkeys((r.stage_no, r.stage) for r in rules))


def rewrite_without_frame(df: DataFrame, text: str, out: str, rules: list[Rule], omitted: str) -> DataFrame:
    """Add column ``out``: ``text`` rewritten by all stages but one.

    Column ``omitted`` holds that stage's place in ``stage_names(rules)``. Its rules change nothing; white space is
    treated as if they were there.
    """
    tmp, names, collapsed = "__rewrite", stage_names(rules), False
    df = df.withColumn(tmp, F.col(text))
    for stage_rules in stages(rules):
        df = df.withColumn(tmp, _state(_pad(F.col(tmp), collapsed)))
        for name, same_name in groupby(stage_rules, key=lambda r: (r.stage_no, r.stage)):
            df = _apply_rules(df, tmp, list(same_name), F.col(omitted) != names.index(name))
        df = df.withColumn(tmp, F.trim(F.col(tmp)["text"]))
        collapsed = _adds_no_other_space(stage_rules)
    return df.withColumnRenamed(tmp, out)


def stage_frame(df: DataFrame, text: str, out: str, rules: list[Rule]) -> DataFrame:
    """Add column ``out``: ``text`` rewritten by one stage (pad, rules in order, trim)."""
    tmp = "__rewrite"
    df = _apply_rules(df.withColumn(tmp, _state(_pad(F.col(text)))), tmp, rules)
    return df.withColumn(out, F.trim(F.col(tmp)["text"])).drop(tmp)


def rewrite_hits_frame(df: DataFrame, text: str, out: str, rules: list[Rule]) -> DataFrame:
    """Add ``out``: ``struct<text, hits>`` after all stages; ``hits`` lists changing rule ids.

    A rule counts as changing a text when its output differs from its input;
    padding and trimming between stages are not counted.
    """
    tmp, collapsed = "__rewrite", False
    none = F.array().cast("array<bigint>")
    df = df.withColumn(tmp, F.struct(F.col(text).alias("text"), none.alias("hits")))

    def apply(state: Column, rule: Rule) -> Column:
        def record(s: Column, y: Column) -> Column:
            hits = F.concat(s["hits"], F.array(F.lit(rule.rule_id).cast("bigint")))
            return F.when(y != s["text"], F.struct(y.alias("text"), F.lower(y).alias("low"), hits.alias("hits"))).otherwise(s)

        def replaced(s: Column) -> Column:
            return _bind(F.regexp_replace(s["text"], F.lit(rule.pattern), F.lit(rule.replacement)), lambda y: record(s, y))

        return _bind(state, lambda s: F.when(_can_match(s, rule), replaced(s)).otherwise(s))

    for stage_rules in stages(rules):
        padded = lambda s: _bind(_pad(s["text"], collapsed), lambda x: F.struct(x.alias("text"), F.lower(x).alias("low"), s["hits"].alias("hits")))
        df = df.withColumn(tmp, _bind(F.col(tmp), padded))
        for chunk in _chunks(stage_rules, RULES_PER_PROJECTION):
            df = df.withColumn(tmp, reduce(apply, chunk, F.col(tmp)))
        df = df.withColumn(tmp, _bind(F.col(tmp), lambda s: F.struct(F.trim(s["text"]).alias("text"), s["hits"].alias("hits"))))
        collapsed = _adds_no_other_space(stage_rules)
    return df.withColumn(out, F.col(tmp)).drop(tmp)
