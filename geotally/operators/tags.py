"""Tag rules: which entities count as breweries.

A rule is ``(key, value)``; ``value=None`` means the key is present with any
value.  Keys and values compare exactly (case, blanks and Unicode form matter)
and a missing key never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, "str | None"]

# Tag rules of each preset, as (key, value); None means any value.
DOCUMENTED: list[Rule] = [
    ("craft", "brewery"),
    ("building", "brewery"),
    ("industrial", "brewery"),
    ("microbrewery", "yes"),
    ("brewery", None),
]
# The literal preset, kept for comparison with older counts: a misspelt key and a literal asterisk.
LITERAL: list[Rule] = [
    ("craft", "brewery"),
    ("industrial", "brewery"),
    ("microbrewery", "yes"),
    ("buliding", "brewery"),
    ("brewery", "*"),
]
# The documented rules plus three extras that were left commented out.
BROAD: list[Rule] = DOCUMENTED + [
    ("man_made", "works"),
    ("shop", "alcohol"),
    ("shop", "beverages"),
]

PRESETS: dict[str, list[Rule]] = {"documented": DOCUMENTED, "literal": LITERAL, "broad": BROAD}


def resolve_rules(rules: str | list[Rule]) -> list[Rule]:
    """A preset name or an explicit rule list."""
    if isinstance(rules, str):
        return PRESETS[rules]
    return list(rules)


def rule_keys(rules: str | list[Rule]) -> list[str]:
    """Distinct tag keys the rules read."""
    return list(dict.fromkeys(k for k, _ in resolve_rules(rules)))


def rule_hit(tags: Column, rule: Rule) -> Column:
    """True when one rule holds; never null."""
    key, value = rule
    if value is None:
        return F.coalesce(F.map_contains_key(tags, F.lit(key)), F.lit(False))
    return F.coalesce(tags.getItem(key) == F.lit(value), F.lit(False))


def matches_any(tags: Column, rules: str | list[Rule]) -> Column:
    """True when at least one rule holds."""
    hits = [rule_hit(tags, r) for r in resolve_rules(rules)]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def matched_rule_count(tags: Column, rules: str | list[Rule]) -> Column:
    """How many of the rules hold."""
    hits = [rule_hit(tags, r).cast("int") for r in resolve_rules(rules)]
    out = hits[0]
    for h in hits[1:]:
        out = out + h
    return out


def match_tags(df: DataFrame, rules: str | list[Rule] = "documented") -> DataFrame:
    """Keep rows whose ``tags`` satisfy any rule."""
    return df.where(matches_any(F.col("tags"), rules))


def keep_tag_keys(tags: Column, keys: list[str]) -> Column:
    """The tag map restricted to some keys, so that wide tag values are not shuffled."""
    wanted = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(tags, lambda k, v: F.array_contains(wanted, k))


def has_tags(df: DataFrame) -> DataFrame:
    """Keep rows whose tag map is non-null and non-empty."""
    return df.where(F.col("tags").isNotNull() & (F.size("tags") > 0))
