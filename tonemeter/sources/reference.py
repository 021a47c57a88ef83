"""Small reference tables that shape a plan: topic keywords and rewrite rules.

People write these tables, so their size does not grow with the corpus. Their
rows become literals in the plan (regular expressions compiled once per task),
which is why they are fetched to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def topic_keywords(keywords: DataFrame, topic: str, match_kind: str) -> list[str]:
    """Distinct keywords of one topic and match kind, in a stable order."""
    chosen = keywords.where((F.col("topic") == topic) & (F.col("match_kind") == match_kind))
    rows = chosen.select("keyword").distinct().collect()
    return sorted(r.keyword for r in rows)


def all_topics(keywords: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Every topic with its 'substring' and 'prefix' keyword lists."""
    rows = keywords.select("topic", "keyword", "match_kind").distinct().collect()
    out: dict[str, dict[str, list[str]]] = {}
    for r in rows:
        out.setdefault(r.topic, {"substring": [], "prefix": []})
        if r.match_kind in ("substring", "prefix"):
            out[r.topic][r.match_kind].append(r.keyword)
    for kinds in out.values():
        for k in kinds:
            kinds[k].sort()
    return out


@dataclass(frozen=True)
class Rule:
    rule_id: int
    stage: str
    stage_no: int
    position: int
    guard: str | None
    pattern: str
    replacement: str


def ordered_rules(rules: DataFrame, stage: str | None = None) -> list[Rule]:
    """Rules ordered by stage_no, position and rule_id; optionally one stage only."""
    if stage is not None:
        rules = rules.where(F.col("stage") == stage)
    rows = rules.select("rule_id", "stage", "stage_no", "position", "guard", "pattern", "replacement").collect()
    out = [Rule(*r) for r in rows]
    out.sort(key=lambda r: (r.stage_no, r.position, r.rule_id))
    return out


def stages(rules: list[Rule]) -> list[list[Rule]]:
    """Group ordered rules into their stages, in stage order."""
    grouped: list[list[Rule]] = []
    for r in rules:
        if grouped and grouped[-1][0].stage_no == r.stage_no:
            grouped[-1].append(r)
        else:
            grouped.append([r])
    return grouped
