"""Migration reconciliation: schema, key, cell and dictionary differences.

Both exports are keyed. For cell comparison the sides are first joined on the key
and a digest of each record, so that only changed records are shuffled with their
values. Those form one array; cells that differ become rows, of which one
comparison expression keeps those that really changed. Past the scan no
operator's schema grows with the table's width, so planning time stays linear in
the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import remove_all_ws
from curata.functions.numbers import WRITTEN_NUMBER

NOTE_MARKERS = ("note", "other", "des", "satisf")


def is_notes_column(name: str, markers=NOTE_MARKERS) -> bool:
    low = name.lower()
    return any(m in low for m in markers)


def diff_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Columns present on one side only, with both row counts."""
    spark = old.sparkSession
    o, n = old.columns, new.columns
    rows = [(c, "old_only") for c in o if c not in set(n)] + [(c, "new_only") for c in n if c not in set(o)]
    old_rows, new_rows = old.count(), new.count()
    fields = spark.createDataFrame(rows, "field string, side string")
    return fields.select("field", "side", F.lit(old_rows).cast("bigint").alias("old_rows"),
                         F.lit(new_rows).cast("bigint").alias("new_rows"))


def diff_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys on one side only: ``change`` is ``dropped`` (old only) or
    ``added`` (new only); repeated keys are listed once."""
    o = old.select(*keys).distinct().withColumn("_o", F.lit(True))
    n = new.select(*keys).distinct().withColumn("_n", F.lit(True))
    j = o.join(n, keys, "full")
    return (j.filter(F.col("_o").isNull() | F.col("_n").isNull())
            .select(*keys, F.when(F.col("_o").isNull(), "added").otherwise("dropped").alias("change")))


def q(name: str) -> str:
    """A column name quoted for SQL text (names may hold dots, spaces, slashes)."""
    return "`" + name.replace("`", "``") + "`"


def lit_sql(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Cleaning of one cell: remove CR and LF, then outer white space.
_CLEAN = "regexp_replace(regexp_replace({x}, '[\\r\\n]', ''), '^\\\\s+|\\\\s+$', '')"
# Cleaning of a notes cell: remove CR and LF, then outer spaces and tabs; null equals ''.
_NOTES_CLEAN = "coalesce(regexp_replace(regexp_replace({x}, '[\\r\\n]', ''), '^[ \\\\t]+|[ \\\\t]+$', ''), '')"
# A cleaned value as a number, if it is written as one.
_NUMBER = "CASE WHEN {x} RLIKE '" + WRITTEN_NUMBER + "' THEN try_cast({x} AS DOUBLE) END"
# A number without an exponent by its digits, without padding zeros and plus sign, so that no digit is lost to rounding.
_DIGITS = ("CASE WHEN {x} RLIKE '^[+-]?[0-9]*[.]?[0-9]*$' THEN regexp_replace(regexp_replace(regexp_replace({x}, "
           "'^[+]?(-?)0*', '$1'), '([.][0-9]*?)0*$', '$1'), '[.]$', '') END")
# Whether cleaned values co and cn differ: null and '' are both missing and two
# missing values are equal; numbers (floored ones rounded half to even at one
# decimal first) compare as numbers when both sides parse, else exact text.
_DIFFERS = """CASE
  WHEN (co IS NULL OR co = '') AND (cn IS NULL OR cn = '') THEN false
  WHEN (co IS NULL OR co = '') OR (cn IS NULL OR cn = '') THEN true
  WHEN xo IS NOT NULL AND xn IS NOT NULL AND NOT isnan(xo) AND NOT isnan(xn)
    THEN CASE WHEN floored THEN floor(rint(xo * 10) / 10) <> floor(rint(xn * 10) / 10) ELSE coalesce(eo <> en AND NOT (xo = 0 AND xn = 0), xo <> xn) END
  ELSE co <> cn END"""


def _records(df: DataFrame, keys: list[str], cols: list[str], name: str) -> DataFrame:
    """One row per key with the values of ``cols``, as text, in one array; copies of a row count once."""
    values = ", ".join(f"CAST({q(c)} AS STRING)" for c in cols)
    return df.selectExpr(*[q(k) for k in keys], f"array({values}) AS {name}").groupBy(*[q(k) for k in keys]).agg(F.min(name).alias(name))


def _changed_keys(old: DataFrame, new: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keys on both sides whose values may differ, by a digest of each record; a blank value counts as missing."""
    digest = "xxhash64(" + ", ".join(f"coalesce(CAST({q(c)} AS STRING), '')" for c in cols) + ")"

    def side(df: DataFrame, name: str) -> DataFrame:
        return (df.selectExpr(*[q(k) for k in keys], f"{digest} AS d").groupBy(*[q(k) for k in keys])
                .agg(F.min("d").alias(f"{name}_least"), F.max("d").alias(f"{name}_most")))

    return (side(old, "_old").join(side(new, "_new"), keys)
            .filter("NOT (_old_least = _new_least AND _old_least = _old_most AND _new_least = _new_most)").select(*[q(k) for k in keys]))


def _changed_cells(old: DataFrame, new: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """``(keys, field, old_value, new_value)`` for every cell whose raw text
    differs, of keys on both sides.

    Records that did not change drop out by their digest, before their values
    are shuffled, and only differing cells of the others become rows.
    """
    changed = _changed_keys(old, new, keys, cols)
    sides = [_records(df.join(changed, keys, "left_semi"), keys, cols, name) for df, name in ((old, "_old"), (new, "_new"))]
    joined = sides[0].join(sides[1], keys).filter("NOT _old <=> _new")
    names = ", ".join(lit_sql(c) for c in cols)
    key_sql = [q(k) for k in keys]
    return (joined.selectExpr(*key_sql, "posexplode(arrays_zip(_old, _new)) AS (fi, cell)")
            .filter("NOT cell._old <=> cell._new")
            .selectExpr(*key_sql, f"element_at(array({names}), fi + 1) AS field", "cell._old AS old_value", "cell._new AS new_value"))


def _differing(long: DataFrame, keys: list[str], floor_cols=(), notes: bool = False) -> DataFrame:
    if notes:
        return (long.selectExpr("*", _NOTES_CLEAN.format(x="old_value") + " AS co",
                                _NOTES_CLEAN.format(x="new_value") + " AS cn")
                .filter("co <> cn").select(*keys, "field", "old_value", "new_value"))
    floored = ", ".join(lit_sql(c) for c in floor_cols) or "NULL"
    cleaned = long.selectExpr("*", _CLEAN.format(x="old_value") + " AS co", _CLEAN.format(x="new_value") + " AS cn",
                              f"coalesce(field IN ({floored}), false) AS floored")
    typed = cleaned.selectExpr("*", f"{_NUMBER.format(x='co')} AS xo", f"{_NUMBER.format(x='cn')} AS xn",
                               f"{_DIGITS.format(x='co')} AS eo", f"{_DIGITS.format(x='cn')} AS en")
    return typed.filter(_DIFFERS).select(*keys, "field", "old_value", "new_value")


def _empty(spark, keys: list[str]) -> DataFrame:
    schema = ", ".join([f"{q(k)} string" for k in keys] + ["field string", "old_value string", "new_value string"])
    return spark.createDataFrame([], schema)


def compared_columns(old: DataFrame, new: DataFrame, keys: list[str], ignore=()) -> tuple[list[str], list[str]]:
    """Common columns split into (value columns, notes columns); keys,
    completion flags and ``ignore`` are left out of the value columns."""
    common = [c for c in old.columns if c in set(new.columns) and c not in keys]
    notes = [c for c in common if is_notes_column(c)]
    values = [c for c in common if c not in notes and "complete" not in c and c not in set(ignore)]
    return values, notes


def diff_cells(old: DataFrame, new: DataFrame, keys: list[str], floor_cols=(), ignore=()) -> DataFrame:
    """Changed value cells after normalising formats.

    ``floor_cols`` compare as numbers rounded to one decimal and floored; other
    columns are stripped of line breaks and outer white space and compare as
    numbers when both sides parse (text otherwise). ``null`` and ``''`` are
    both missing. Returns raw old and new values.
    """
    values, _ = compared_columns(old, new, keys, ignore)
    if not values:
        return _empty(old.sparkSession, keys)
    return _differing(_changed_cells(old, new, keys, values), keys, floor_cols)


def diff_notes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Changed free-text cells, ignoring outer spaces/tabs and all CR/LF;
    null equals ''."""
    _, notes = compared_columns(old, new, keys)
    if not notes:
        return _empty(old.sparkSession, keys)
    return _differing(_changed_cells(old, new, keys, notes), keys, notes=True)


DICT_TRIMMED = ("form_name", "section_header", "field_type", "field_note")
DICT_SQUASHED = ("select_choices_or_calculations", "branching_logic", "field_annotation")


def diff_dictionaries(old: DataFrame, new: DataFrame, trimmed=DICT_TRIMMED, squashed=DICT_SQUASHED) -> DataFrame:
    """Fields on one side only and changed attributes of common fields.

    Labels are ignored; trimmed attributes compare after trimming, choices,
    branching and annotations after removing all white space; null equals ''.
    """
    attrs = list(trimmed) + list(squashed)

    def side(df, name):
        return (df.withColumn("_field", F.trim(F.col("field_name"))).dropDuplicates(["_field"])
                .select("_field", F.struct(*[F.col(a).alias(a) for a in attrs]).alias(name),
                        F.lit(True).alias(f"{name}_hit")))

    j = side(old, "_old").join(side(new, "_new"), "_field", "full")
    one_side = (j.filter(F.col("_old_hit").isNull() | F.col("_new_hit").isNull())
                .select(F.col("_field").alias("field"),
                        F.when(F.col("_new_hit").isNull(), "only_old").otherwise("only_new").alias("attribute"),
                        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value")))

    def norm(c, a):
        c = F.coalesce(c, F.lit(""))
        return F.trim(c) if a in trimmed else remove_all_ws(c)

    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col("_old")[a].alias("old_value"),
                               F.col("_new")[a].alias("new_value"),
                               (norm(F.col("_old")[a], a) != norm(F.col("_new")[a], a)).alias("_d"))
                      for a in attrs])
    both = (j.filter(F.col("_old_hit") & F.col("_new_hit"))
            .select(F.col("_field").alias("field"), F.inline(cells)).filter("_d").drop("_d"))
    return one_side.unionByName(both)
