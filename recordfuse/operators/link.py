"""Linking two sources with null-tolerant field rules.

A pair links when its blocking keys are equal and every field rule holds. A field rule is
x ~ y (equal, or either side missing); an either-or group passes when some pair in it is
compatible (or, in strict form, when some pair is equal or no pair can be compared).

`plain_link` states the rule as one join condition, which Spark evaluates as a sort-merge
join on the key with the rules as a residual filter: every pair inside a key is tested, so
a key carried by many rows costs quadratic time in one task.

`link_pairs` finds the same pairs without testing all pairs within a key. It uses the
null pattern of the compared fields: for a left row with pattern p and a right row with
pattern q, the rule holds exactly when the two rows agree on the fields present in both
(p AND q). Each left row is therefore emitted once per possible right pattern q, keyed on
(key, p, q, its values on p AND q), and each right row once per possible left pattern p,
keyed the same way. Only the patterns the other side actually has on the same key are
emitted. An equi-join on that key returns exactly the pairs that satisfy the
field rules, each once, so the work grows with the number of linked pairs, and hot keys are
split by value rather than tested pairwise. Either-or groups are applied as a residual
filter on those candidates.

Keys that few rows of one side carry, which are nearly all, need no probes: their pairs are
tested directly, with fewer comparisons per row than a row could have probes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.functions.match import any_compatible, compatible, strict_any
from recordfuse.operators.multiplicity import content_id
from recordfuse.session import materialize

Pair = tuple[str, str]


@dataclass(frozen=True)
class LinkRules:
    """Match rules between a left and a right table whose columns are already distinct.

    key: (left column, right column) compared with strict equality; NULL never links.
    fields: pairs that must each be compatible (x ~ y).
    either: groups of pairs; each group passes when some pair in it passes.
    strict_either: use `strict_any` instead of `any_compatible` for the groups.
    """

    key: Pair
    fields: tuple[Pair, ...] = ()
    either: tuple[tuple[Pair, ...], ...] = ()
    strict_either: bool = False

    def without(self, rule: str) -> "LinkRules":
        """The same rules with one field rule (by left column) or group (by index) removed."""
        if rule.startswith("either:"):
            i = int(rule.split(":", 1)[1])
            return replace(self, either=tuple(g for j, g in enumerate(self.either) if j != i))
        return replace(self, fields=tuple(p for p in self.fields if p[0] != rule))

    def group_condition(self) -> Column:
        """The either-or groups as one boolean expression (TRUE when there are none)."""
        cond = F.lit(True)
        combine = strict_any if self.strict_either else any_compatible
        for group in self.either:
            cond = cond & combine([(F.col(a), F.col(b)) for a, b in group])
        return cond

    def condition(self) -> Column:
        """The whole rule as one join condition over the two tables' columns."""
        cond = F.col(self.key[0]) == F.col(self.key[1])
        for a, b in self.fields:
            cond = cond & compatible(F.col(a), F.col(b))
        return cond & self.group_condition()


def plain_link(left: DataFrame, right: DataFrame, rules: LinkRules, how: str = "full") -> DataFrame:
    """Join on the whole rule in one condition (the direct form, which tests all pairs of a
    key; kept to check `link_pairs` against)."""
    return left.join(right, rules.condition(), how)


def _pattern(cols: list[str]) -> Column:
    p = F.lit(0)
    for i, c in enumerate(cols):
        p = p + F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return p


def _base(df: DataFrame, id_col: str, key: str, fields: list[str], extra: list[str], side: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"{side}_id"),
        F.col(key).alias("_key"),
        _pattern(fields).alias(f"_{side}p"),
        *[F.col(c).alias(f"_{side}v{i}") for i, c in enumerate(fields)],
        *[F.col(c) for c in extra],
    )


def _probes(base: DataFrame, patterns: DataFrame, k: int, extra: list[str], side: str) -> DataFrame:
    """Emit one probe row per null pattern the other side has on the same key, keyed on the content id of
    the key, both patterns and the values of the fields present in both."""
    other = "r" if side == "l" else "l"
    exploded = base.join(patterns, "_key", "inner").select(
        "*", F.explode(F.col(f"_{other}_patterns")).alias(f"_{other}p")
    )
    masked = [
        F.when((F.col(f"_{other}p").bitwiseAND(F.lit(1 << i))) != 0, F.col(f"_{side}v{i}")).alias(f"_m{i}")
        for i in range(k)
    ]
    probe = exploded.select(f"{side}_id", "_key", "_lp", "_rp", *masked, *extra)
    return probe.select(f"{side}_id", content_id(["_key", "_lp", "_rp", *[f"_m{i}" for i in range(k)]]).alias("_probe"), *extra)


def key_patterns(lbase: DataFrame, rbase: DataFrame, direct_rows: int) -> DataFrame:
    """Per key that more than `direct_rows` rows of each side carry, the distinct null patterns of
    each side (at most 2^k values each), from one partially aggregated pass over both sides."""
    tagged = lbase.select("_key", F.lit(True).alias("_left"), F.col("_lp").alias("_p")).unionByName(
        rbase.select("_key", F.lit(False).alias("_left"), F.col("_rp").alias("_p"))
    )
    sets = tagged.groupBy("_key").agg(
        F.collect_set(F.when(F.col("_left"), F.col("_p"))).alias("_l_patterns"),
        F.collect_set(F.when(~F.col("_left"), F.col("_p"))).alias("_r_patterns"),
        F.count_if("_left").alias("_l_rows"),
        F.count_if(~F.col("_left")).alias("_r_rows"),
    )
    return sets.where(F.least("_l_rows", "_r_rows") > direct_rows).drop("_l_rows", "_r_rows")


def link_pairs(
    left: DataFrame,
    right: DataFrame,
    rules: LinkRules,
    left_id: str,
    right_id: str,
    direct_rows: int | None = None,
) -> DataFrame:
    """All (left_id, right_id) pairs that satisfy `rules`, without testing all pairs of a hot key
    (see the module notes). Ids must be unique within each table.

    Keys that at most `direct_rows` rows of one side carry (2^k by default) are joined directly. On
    the other keys each row is emitted once per null pattern that the other side actually has there,
    at most 2^k times, keyed by value.
    """
    lfields = [a for a, _ in rules.fields]
    rfields = [b for _, b in rules.fields]
    lextra = sorted({a for g in rules.either for a, _ in g})
    rextra = sorted({b for g in rules.either for _, b in g})
    lbase = _base(left, left_id, rules.key[0], lfields, lextra, "l")
    rbase = _base(right, right_id, rules.key[1], rfields, rextra, "r")
    k = len(lfields)
    patterns = materialize(key_patterns(lbase, rbase, 1 << k if direct_rows is None else direct_rows))  # stored, so that the joins with hot keys can be split

    same_key = F.col("l._key") == F.col("r._key")
    agreeing = same_key
    for i in range(k):
        agreeing = agreeing & compatible(F.col(f"l._lv{i}"), F.col(f"r._rv{i}"))
    hot = patterns.select("_key")
    direct = lbase.join(hot, "_key", "left_anti").alias("l").join(rbase.join(hot, "_key", "left_anti").alias("r"), agreeing)

    lp = _probes(lbase, patterns.select("_key", "_r_patterns"), k, lextra, "l").alias("l")
    rp = _probes(rbase, patterns.select("_key", "_l_patterns"), k, rextra, "r").alias("r")
    probed = lp.join(rp, F.col("l._probe") == F.col("r._probe"))

    ids = [F.col("l.l_id").alias(left_id), F.col("r.r_id").alias(right_id)]
    groups = _qualified_groups(rules)
    return direct.where(groups).select(*ids).unionByName(probed.where(groups).select(*ids))


def _qualified_groups(rules: LinkRules) -> Column:
    combine = strict_any if rules.strict_either else any_compatible
    cond = F.lit(True)
    for group in rules.either:
        cond = cond & combine([(F.col(f"l.{a}"), F.col(f"r.{b}")) for a, b in group])
    return cond
