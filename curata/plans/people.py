"""One key per person across all databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import contains_ci, is_blank
from curata.operators import harmonize as H
from curata.operators.components import components
from curata.plans.adult import ADULT_SPINE_CTE
from curata.plans.family import LINK_CTE, linked_visits
from curata.plans.households import teen_visits
from curata.sources import Tables

NOT_ONE_PERSON = "not the same person"


def clean_id(column: str):
    return F.upper(F.trim(column))


def alias_links(aliases: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of IDs that belong to one person; pairs noted as false or with a missing ID drop."""
    return (aliases.filter(~contains_ci(F.col("Notes"), NOT_ONE_PERSON) & ~is_blank("subject_id1") & ~is_blank("subject_id2"))
            .select(clean_id("subject_id1").alias("a"), clean_id("subject_id2").alias("b")))


def persons(aliases: DataFrame) -> DataFrame:
    """``id`` and ``person_id``, the person's smallest ID, for each ID that an alias pair names.

    Pairs may chain: A with B and B with C make one person.
    """
    links = alias_links(aliases)
    alone = links.filter("a = b").select(F.col("a").alias("id"))
    groups = components(links).withColumnRenamed("component", "person_id")
    return groups.unionByName(alone.distinct().join(groups, "id", "left_anti").withColumn("person_id", F.col("id")))


def registry(found: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per ID of ``found`` (``id``, ``database``) and of the aliases, with its person's key, number of IDs and databases.

    IDs compare trimmed and in upper case; blank ones are ignored.
    """
    held = found.select(clean_id("id").alias("id"), "database").filter(~is_blank("id")).distinct()
    known = persons(aliases)
    ids = held.select("id").union(known.select("id")).distinct()
    keyed = ids.join(known, "id", "left").withColumn("person_id", F.coalesce("person_id", "id"))
    people = (keyed.join(held, "id", "left").groupBy("person_id")
              .agg(F.count_distinct("id").alias("n_ids"), F.array_sort(F.collect_set("database")).alias("databases")))
    return keyed.join(people, "person_id").select("id", "person_id", "n_ids", "databases")


def person_registry(spark: SparkSession, base: str) -> DataFrame:
    """Person key of every participant ID of the adult, child, teen and parent databases and of the alias list."""
    t = Tables(spark, base)
    found = {"adult": H.adult_spine(t.adult_records).select("subject"), "child": H.child_spine(t.child_records).select("subject"),
             "teen": teen_visits(t.teen_records).select("subject"), "parent": linked_visits(t).select("attending_parent")}
    held = None
    for database, ids in found.items():
        ids = ids.toDF("id").withColumn("database", F.lit(database))
        held = ids if held is None else held.unionByName(ids)
    return registry(held, t.aliases)


# The same registry in DuckDB SQL, as an independent statement of it for the tests.
PERSON_REGISTRY_SQL = "WITH RECURSIVE " + ADULT_SPINE_CTE + ", " + LINK_CTE + """,
teen AS (
  SELECT r.id, trim(b.subject_id) AS subject
  FROM teen_records r JOIN teen_records b ON r.id = b.id AND b.redcap_event_name = 'visit_arm_1'
  WHERE coalesce(strpos(b.subject_id, '_'), 0) = 0 AND coalesce(trim(b.subject_id), '') <> 'TEST'
),
held AS (
  SELECT DISTINCT upper(trim(id)) AS id, database FROM (
    SELECT subject AS id, 'adult' AS database FROM adult_spine UNION ALL SELECT subject, 'child' FROM child_spine
    UNION ALL SELECT subject, 'teen' FROM teen UNION ALL SELECT attending_parent, 'parent' FROM linked)
  WHERE trim(id) <> ''
),
pairs AS (
  SELECT upper(trim(subject_id1)) AS a, upper(trim(subject_id2)) AS b FROM aliases
  WHERE NOT coalesce(lower(Notes) LIKE '%not the same person%', false) AND trim(subject_id1) <> '' AND trim(subject_id2) <> ''
),
ids AS (SELECT id FROM held UNION SELECT a FROM pairs UNION SELECT b FROM pairs),
reach AS (
  SELECT id, id AS other FROM ids
  UNION SELECT r.id, CASE WHEN p.a = r.other THEN p.b ELSE p.a END FROM reach r JOIN pairs p ON r.other IN (p.a, p.b)
)
SELECT r.id, min(r.other) AS person_id, count(DISTINCT r.other) AS n_ids,
       coalesce(list_sort(list(DISTINCT h.database) FILTER (h.database IS NOT NULL)), []) AS databases
FROM reach r LEFT JOIN held h ON h.id = r.other GROUP BY r.id
"""
