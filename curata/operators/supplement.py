"""Merging supplement interviews into their regular interviews.

A supplement repeats one module of a wide interview (mood items) under a
variant of the regular ID. Both are keyed by the normalised ID and respondent
type, so the merge is a keyed join, not a positional alignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import normalize_ksads_id

SUPPLEMENT_MARKER = "MOOD"
KEEP_FROM_REGULAR = ("patientid", "patienttype", "dateofinterview")


def merge_supplement(df: DataFrame, replace: list[str], id_col: str = "patientid", type_col: str = "patienttype",
                     marker: str = SUPPLEMENT_MARKER, keep=KEEP_FROM_REGULAR) -> DataFrame:
    """Merge supplement rows (ID contains ``marker``, any case) into regular rows.

    Regular only: kept. Supplement only: kept under the normalised ID, with
    ``merge_source`` = ``supplement``. Both: the regular row with the
    ``replace`` columns taken from the supplement, blanks included; ``keep``
    columns always stay the regular row's. Of several supplements of one key the
    one with the smallest ID is merged; the others stay as rows of their own,
    marked ``supplement``, but copies of a merged one drop with it. Adds
    ``merge_source`` (``regular``, ``merged``, ``supplement``).

    Whole rows are read once. They meet one narrow row per supplemented key,
    which holds the merged supplement's ``replace`` values only.
    """
    replaced = [c for c in df.columns if c in set(replace) - set(keep) - {id_col, type_col}]
    key, is_sup = normalize_ksads_id(F.col(id_col)), F.coalesce(F.upper(F.col(id_col)).contains(marker), F.lit(False))
    values = F.struct(*[F.col(f"`{c}`") for c in replaced]) if replaced else F.lit(0)
    chosen = (df.select(key.alias("_k"), F.col(type_col).alias("_t"), is_sup.alias("_sup"), F.struct(F.col(id_col).alias("id"), values.alias("values")).alias("_s"))
              .groupBy("_k", "_t").agg(F.min(F.when(F.col("_sup"), F.col("_s"))).alias("_s"), F.max(~F.col("_sup")).alias("_paired"))
              .filter("_s is not null"))
    rows = df.withColumns({"_key": key, "_sup": is_sup})
    j = rows.join(chosen, (F.col("_key") == F.col("_k")) & (F.col(type_col) == F.col("_t")), "left")
    merged_away = F.col("_sup") & F.coalesce(F.col("_paired") & (F.col("_s.id") == F.col(id_col)) & (F.col("_s.values") == values), F.lit(False))
    merged = ~F.col("_sup") & F.col("_s").isNotNull()
    out = {c: F.when(merged, F.col("_s.values")[c]).otherwise(F.col(f"`{c}`")) for c in replaced}
    out[id_col] = F.when(F.col("_sup"), F.col("_key")).otherwise(F.col(id_col))
    source = F.when(merged, "merged").when(F.col("_sup"), "supplement").otherwise("regular")
    return j.filter(~merged_away).select(*[out.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns], source.alias("merge_source"))
