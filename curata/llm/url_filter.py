"""Judge URLs by rules on hosts and path prefixes.

Each URL is expanded into host-suffix and path-prefix expressions. These meet
the rules in an equi-join on a short prefix of their SHA-256 digests; the full
digest then confirms the hit, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.common import ascii_lower

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that the join compares


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
          default: str = "allow") -> DataFrame:
    """Return id, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's path. The longest
    fitting rule wins; between equally long ones the longer host, then a block.
    URLs that no rule fits, null and malformed ones included, get a null rule
    and the ``default`` verdict. Every input row gives one row, repeated ones
    too; further columns are left out. Rules with a null part are void.

    Only suffixes and prefixes of the lengths that rules have are expanded, so
    the work per URL depends on the rules and not on the URL's length.
    """
    rules = rules.select("host", "path", "verdict").na.drop()
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    urls = pages.select(F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    expressions = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
                   for labels in sorted(shape[0]) for length in sorted(shape[1])]
    if not expressions:
        return urls.select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    text = F.concat("host", "path")
    listed = rules.select(
        F.sha2(text, 256).alias("full"),
        F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("blocks"), text.alias("rule"), "verdict").alias("rank"))
    listed = listed.withColumn("short", F.left("full", F.lit(PREFIX_DIGITS)))
    asked = (urls.select("host", "path").distinct()
             .select("host", "path", F.explode(F.array_distinct(F.array(*expressions))).alias("expression"))
             .select("host", "path", F.sha2("expression", 256).alias("digest")))
    hits = (asked.join(listed, F.left("digest", F.lit(PREFIX_DIGITS)) == F.col("short"))
            .where(F.col("digest") == F.col("full"))
            .groupBy("host", "path").agg(F.max("rank").alias("best")))
    return (urls.join(hits, ["host", "path"], "left")
            .select(id_column, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
