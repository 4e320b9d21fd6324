"""Release tiers: restricted (all fields) and open (restricted fields removed).

Both tiers are projections of one frame of released rows, so they always hold
the same rows. Allow-lists (inventory keys, releasable PINs) stay distributed
and are applied as semi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RestrictedFieldMissing(ValueError):
    """A field declared restricted is absent from the data."""


class LeakDetected(AssertionError):
    """An open tier holds a restricted field, or a released key is not allowed."""


def split_tiers(df: DataFrame, restricted: list[str], strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(restricted_tier, open_tier)``. With ``strict`` a restricted field
    missing from ``df`` is an error (it may have been renamed and would leak)."""
    missing = [c for c in restricted if c not in set(df.columns)]
    if strict and missing:
        raise RestrictedFieldMissing(f"restricted fields absent from the data: {missing}")
    open_tier = df.drop(*[c for c in restricted if c in set(df.columns)])
    check_open_schema(open_tier, restricted)
    return df, open_tier


def check_open_schema(open_tier: DataFrame, restricted: list[str]) -> None:
    leaked = [c for c in open_tier.columns if c in set(restricted)]
    if leaked:
        raise LeakDetected(f"open tier holds restricted fields: {leaked}")


def check_keys_allowed(released: DataFrame, allowed: DataFrame, on: list[tuple[str, str]]) -> None:
    """Fail when some released key is missing from ``allowed`` (one anti-join;
    at most a few offending keys reach the Spark driver)."""
    a = allowed.select(*[F.col(r).alias(f"_a{i}") for i, (_, r) in enumerate(on)]).distinct()
    cond = None
    for i, (l, _) in enumerate(on):
        c = released[l] == a[f"_a{i}"]
        cond = c if cond is None else cond & c
    bad = released.join(a, cond, "left_anti").select(*[l for l, _ in on]).limit(5).collect()
    if bad:
        raise LeakDetected(f"released keys outside the allow-list, e.g. {bad}")


def redact(df: DataFrame, listed: DataFrame, fields: list[str], on: list[tuple[str, str]]) -> DataFrame:
    """Blank ``fields`` (``''``; null stays null) on rows whose key is listed.
    Row count and all other fields are unchanged."""
    keys = listed.select(*[F.col(r).alias(f"_l{i}") for i, (_, r) in enumerate(on)]).distinct() \
        .withColumn("_hit", F.lit(True))
    cond = None
    for i, (l, _) in enumerate(on):
        c = df[l] == keys[f"_l{i}"]
        cond = c if cond is None else cond & c
    j = df.join(keys, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    fset = set(fields)
    return j.select(*[(F.when(hit & df[c].isNotNull(), F.lit("")).otherwise(df[c]) if c in fset else df[c]).alias(c)
                      for c in df.columns])
