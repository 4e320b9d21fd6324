"""Instrument statuses: presence flags and ordered transition rules.

A status starts as ``YES`` (data found) or ``NO`` (expected, not found) and then
passes through an ordered list of rules. Each rule reads the result of the rules
before it, so a first-match ``CASE`` would be wrong. Rules are evaluated as one
array of ``(fires, from, to)`` structs folded with ``aggregate``: every predicate
is computed once and the expression grows linearly with the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YES, NO, YES_BUT, NE = "YES", "NO", "YES BUT", "NE"

# Every status the inventory may hold.
STATUSES = ("YES", "NO", "YES BUT", "NE", "NE AGE", "NE PM", "NE TRELLO", "NE X",
            "SEE V1", "SEE V2", "SEE CR", "SEE DOUBLE")


@dataclass(frozen=True)
class Rule:
    """Set the status to ``to`` where ``predicate`` holds and the current
    status equals ``from_status`` (any status when ``from_status`` is None).
    ``predicate`` is a Column or a SQL expression; null counts as false."""

    predicate: Column | str
    from_status: str | None
    to: str

    def fires(self) -> Column:
        p = F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate
        return F.coalesce(p, F.lit(False))


def set_status(predicate: Column | str, to: str) -> list[Rule]:
    """Unconditional override where ``predicate`` holds."""
    return [Rule(predicate, None, to)]


def waive(predicate: Column | str, to: str) -> list[Rule]:
    """Waive to ``to``: ``NO`` becomes ``to`` and ``YES`` becomes ``YES BUT``."""
    return [Rule(predicate, NO, to), Rule(predicate, YES, YES_BUT)]


def recode_status(predicate: Column | str, from_status: str, to: str) -> list[Rule]:
    return [Rule(predicate, from_status, to)]


def fold_rules(start: Column, rules: list[Rule]) -> Column:
    """The status after applying ``rules`` in order to ``start``."""
    if not rules:
        return start
    arr = F.array(*[F.struct(r.fires().alias("fires"),
                             F.lit(r.from_status).cast("string").alias("src"),
                             F.lit(r.to).alias("dst")) for r in rules])

    def step(acc, r):
        match = r["fires"] & (r["src"].isNull() | F.coalesce(r["src"] == acc, F.lit(False)))
        return F.when(match, r["dst"]).otherwise(acc)

    return F.aggregate(arr, start.cast("string"), step)


def apply_rules(df: DataFrame, rules: list[Rule], col: str = "status", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the status column after the ordered rules."""
    return df.withColumn(out or col, fold_rules(F.col(col), rules))


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Rules from a table ``(seq, predicate, from_status, to_status)``.

    Only rule definitions reach the Spark driver; they are schema-sized.
    """
    rows = rules.orderBy("seq").collect()
    return [Rule(r["predicate"], r["from_status"], r["to_status"]) for r in rows]


def presence_flag(df: DataFrame, found: DataFrame, on: list[tuple[str, str]], col: str = "status",
                  null_safe: bool = False) -> DataFrame:
    """Add ``col`` = ``YES`` where some ``found`` row has the same key, else ``NO``.

    ``on`` pairs a column of ``df`` with a column of ``found``. The found keys
    are made distinct first (a partial aggregate before the shuffle), so
    repeated sessions count once and never add rows. Null keys match nothing
    unless ``null_safe``.
    """
    right_names = [f"_k{i}" for i in range(len(on))]
    keys = found.select(*[F.col(r).alias(n) for (_, r), n in zip(on, right_names)]).distinct() \
        .withColumn("_found", F.lit(True))
    cond = None
    for (left, _), n in zip(on, right_names):
        c = df[left].eqNullSafe(keys[n]) if null_safe else df[left] == keys[n]
        cond = c if cond is None else cond & c
    joined = df.join(keys, cond, "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.when(keys["_found"], F.lit(YES)).otherwise(F.lit(NO)).alias(col))


def is_in(c: Column | str, values) -> Column:
    """Null-safe membership (null gives false)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(list(values)), F.lit(False))


def not_in(c: Column | str, values) -> Column:
    """True when ``c`` is null or outside ``values``."""
    return ~is_in(c, values)
