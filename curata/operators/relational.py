"""Keyed relational steps: per-key picks, baselines, exclusions, carried and
merged statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], ascending: bool = True) -> DataFrame:
    """The first row per key when rows are ordered by ``order`` (ascending or
    descending), nulls last in both directions; remaining ties go to the
    smallest row.

    Written as one ``min``/``max`` over a struct of the ordering values and the
    row, so Spark combines each key map-side before the shuffle and a hot key
    never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    if ascending:
        rank = [F.col(c).isNull() for c in order] + [F.col(c) for c in order]
        pick = F.min(F.struct(*[r.alias(f"_o{i}") for i, r in enumerate(rank)],
                              F.struct(*[F.col(c) for c in rest]).alias("_row")))
    else:
        rank = [F.col(c).isNotNull() for c in order] + [F.col(c) for c in order]
        pick = F.max(F.struct(*[r.alias(f"_o{i}") for i, r in enumerate(rank)],
                              F.struct(*[F.col(c) for c in rest]).alias("_row")))
    g = df.groupBy(*keys).agg(pick.alias("_p"))
    return g.select(*keys, *[F.col("_p._row")[c].alias(c) for c in rest]).select(*df.columns)


def days_from_baseline(df: DataFrame, subject: str = "subject", date: str = "event_date",
                       out: str = "daysfromtime0") -> DataFrame:
    """Days since the subject's earliest non-null date.

    The per-subject minimum is a partial aggregate joined back, so a subject
    with very many rows is combined map-side rather than sorted in one task.
    """
    first = df.groupBy(F.col(subject).alias("_s")).agg(F.min(date).alias("_t0"))
    j = df.join(first, df[subject].eqNullSafe(first["_s"]), "left")
    return j.select(*[df[c] for c in df.columns], F.datediff(df[date], F.col("_t0")).cast("int").alias(out))


def exclude_keys(df: DataFrame, exclusions: DataFrame, subject: str = "subject", event: str = "redcap_event",
                 norm=lambda c: F.upper(F.trim(c))) -> DataFrame:
    """Remove excluded subjects or subject-events.

    ``exclusions`` has ``subject`` and ``event``; a null ``event`` removes
    every row of the subject. Subjects compare after ``norm``.
    """
    whole = exclusions.filter(F.col("event").isNull()).select(norm(F.col("subject")).alias("_xs")).distinct()
    single = (exclusions.filter(F.col("event").isNotNull())
              .select(norm(F.col("subject")).alias("_ys"), F.col("event").alias("_ye")).distinct())
    key = norm(F.col(subject))
    out = df.join(whole, key == whole["_xs"], "left_anti")
    return out.join(single, (norm(out[subject]) == single["_ys"]) & (out[event] == single["_ye"]), "left_anti")


def carry_forward(current: DataFrame, previous: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Bring columns of an older snapshot into the current one.

    ``cols`` maps each carried column to its default for rows the previous
    snapshot lacks. The previous side is made unique per key first, so the
    row count equals the current snapshot's.
    """
    prev = (previous.groupBy(*[F.col(k).alias(f"_p_{k}") for k in keys])
            .agg(*[F.min(c).alias(f"_v_{c}") for c in cols]).withColumn("_hit", F.lit(True)))
    cond = None
    for k in keys:
        c = current[k] == prev[f"_p_{k}"]
        cond = c if cond is None else cond & c
    j = current.join(prev, cond, "left")
    return j.select(*[current[c] for c in current.columns],
                    *[F.when(F.col("_hit"), F.col(f"_v_{c}")).otherwise(F.lit(d)).alias(c)
                      for c, d in cols.items()])


def merge_by_key(target: DataFrame, batch: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``: batch rows replace target rows of the
    same key, new keys are inserted, other target rows stay.

    Adds ``changed`` (inserted, or a ``compare`` column differs) and
    ``_action`` (``insert``, ``update``, ``same``, ``keep``). Re-merging the
    result with the same batch changes nothing. One full outer join on the key.
    """
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns]).withColumn("_t_hit", F.lit(True))
    b = batch.withColumn("_b_hit", F.lit(True))
    cond = None
    for k in keys:
        c = b[k] == t[f"_t_{k}"]
        cond = c if cond is None else cond & c
    j = b.join(t, cond, "full")
    in_b, in_t = F.col("_b_hit").isNotNull(), F.col("_t_hit").isNotNull()
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    action = (F.when(in_b & ~in_t, "insert").when(in_b & differs, "update").when(in_b, "same")
              .otherwise("keep"))
    cols = [F.when(in_b, F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c) for c in batch.columns]
    return j.select(*cols, action.alias("_action"),
                    (in_b & (~in_t | differs)).alias("changed"))


def project(df: DataFrame, cols: list[str] | None = None, rename: dict | None = None,
            constants: dict | None = None) -> DataFrame:
    """Select (in order), rename and add constant columns in one projection."""
    cols = list(df.columns) if cols is None else cols
    rename = rename or {}
    out = [F.col(f"`{c}`").alias(rename.get(c, c)) for c in cols]
    out += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*out)


def select_by_pattern(df: DataFrame, include=(), exclude=(), keep=(), prefix: bool = False) -> DataFrame:
    """Columns whose name contains (or starts with) any ``include`` pattern
    and none of ``exclude``, plus ``keep``; chosen from the schema, one select."""
    def hit(name, pats):
        return any(name.startswith(p) if prefix else p in name for p in pats)
    chosen = [c for c in df.columns if c in keep or ((not include or hit(c, include)) and not hit(c, exclude))]
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def keep_where(df: DataFrame, predicate) -> DataFrame:
    """Rows where the predicate is true; null counts as false."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def drop_where(df: DataFrame, predicate) -> DataFrame:
    """Rows where the predicate is not true; rows where it is null stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def drop_flagged(df: DataFrame, flag: str, marker=1) -> DataFrame:
    """Drop rows whose flag equals ``marker``; null flags stay."""
    return drop_where(df, F.col(flag) == marker)


def fill_missing(df: DataFrame, col: str, *fallbacks) -> DataFrame:
    """Fill nulls (not blanks) from other columns or constants, in order."""
    alts = [F.col(f) if isinstance(f, str) and f in df.columns else F.lit(f) for f in fallbacks]
    return df.withColumn(col, F.coalesce(F.col(col), *alts))


def assign_where(df: DataFrame, predicate, col: str, value) -> DataFrame:
    """Masked update: ``col`` becomes ``value`` where the predicate is true."""
    v = value if not isinstance(value, (str, int, float, bool)) else F.lit(value)
    return df.withColumn(col, F.when(F.coalesce(predicate, F.lit(False)), v).otherwise(F.col(col)))


def slice_cohort(df: DataFrame, id_col: str, token: str, other_families=(), event_col: str | None = None,
                 events=None) -> DataFrame:
    """Rows of one cohort (ID contains ``token``), optionally some events,
    without the other cohort's column families (name prefixes)."""
    out = keep_where(df, F.col(id_col).contains(token))
    if event_col is not None and events is not None:
        out = keep_where(out, F.col(event_col).isin(list(events)))
    return select_by_pattern(out, exclude=tuple(other_families), prefix=True)


def extract_instrument(df: DataFrame, cols: list[str], event_col: str, event: str,
                       subjects: DataFrame | None = None, subject_col: str = "subject") -> DataFrame:
    """One instrument's columns at one event. ``subjects`` None means
    everyone; a (possibly empty) table restricts to its subjects."""
    out = df.filter(F.col(event_col) == event)
    if subjects is not None:
        s = subjects.select(F.col(subject_col).alias("_s")).distinct()
        out = out.join(s, out[subject_col] == s["_s"], "left_semi")
    return out.select(*cols)


def outer_with_provenance(left: DataFrame, right: DataFrame, on: list[str],
                          labels=("both", "left_only", "right_only"), col: str = "merge") -> DataFrame:
    """Full join on ``on`` with a provenance label per row."""
    lm = left.withColumn("_l", F.lit(True))
    rm = right.withColumn("_r", F.lit(True))
    j = lm.join(rm, on, "full")
    prov = (F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), labels[0])
            .when(F.col("_l").isNotNull(), labels[1]).otherwise(labels[2]))
    return j.withColumn(col, prov).drop("_l", "_r")


def restrict_to_allowed(df: DataFrame, allowed: DataFrame, key: str, allowed_key: str | None = None,
                        prefix_len: int | None = None) -> DataFrame:
    """Rows whose key (or its first ``prefix_len`` characters) is allowed;
    the allow-list stays distributed (a semi-join)."""
    a = allowed.select(F.col(allowed_key or key).alias("_a")).distinct()
    k = F.substring(F.col(key), 1, prefix_len) if prefix_len else F.col(key)
    return df.join(a, k == a["_a"], "left_semi")


def find_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def count_distinct_with_null(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` counting null as one value."""
    return df.agg((F.count_distinct(col) + F.max(F.col(col).isNull()).cast("int")).alias("distinct"))


def sort_nulls_last(df: DataFrame, cols: list[str], ascending: bool = True) -> DataFrame:
    """Multi-key sort with nulls last in either direction."""
    order = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in cols]
    return df.orderBy(*order)


def head(df: DataFrame, n: int, order: list[str], ascending: bool = True) -> DataFrame:
    """The first ``n`` rows under an explicit order (a top-n report)."""
    return sort_nulls_last(df, order, ascending).limit(n)
