"""Find groups of near-duplicate documents by SetSketch registers of their word shingles.

Documents with the same shingles form one class. Classes that agree in a band of
registers are candidates, gathered around the smallest ID of the band. Most
bands are shared by chance where a corpus has many texts of moderate similarity,
so the likelihood of the registers, 480 bytes a document, decides next which
candidates may be near copies. Only those are joined into clusters, and only
texts in clusters are read again, to verify pairs on the full sets of shingles.

Both searches visit each document once and look only at documents that no group
has yet, so a large group of near copies takes about one comparison per
document. Tasks get groups up to a bounded total size. A larger group is dealt
into blocks, and each pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm import setsketch as ss
from curata.llm.common import groups_for, map_rows, show_package, stored
from curata.operators.components import components

LEAST_PERCENT = 75
TASK_SHINGLES = 1_500_000
TASK_SKETCHES = 20_000
AT_ONCE = 400_000  # shingles sketched at once


def fingerprints(columns: list[list]) -> list[list]:
    """Of each document: number of shingles, two hashes of their set, the bands and the registers."""
    sizes, first, second, found, registers, waiting = [], [], [], [], [], []
    for text in columns[1]:
        own = ss.shingles(text or b"")
        sizes.append(len(own))
        first.append(int(own.sum().view(np.int64)) if len(own) else 0)
        second.append(int(ss.mixed(own ^ np.uint64(ss.FACTOR)).sum().view(np.int64)) if len(own) else 0)
        waiting.append(own)
        if len(sizes) == len(columns[1]) or sum(sizes[len(found):]) + 500 * len(waiting) > AT_ONCE:
            sketches = ss.sketch(waiting)
            found += ss.bands(sketches).tolist()
            registers += [x.tobytes() for x in sketches]
            waiting = []
    return [columns[0], sizes, first, second, found, registers]


def linked(ids: np.ndarray, sizes: np.ndarray, registers: np.ndarray, sets: list[np.ndarray] | None = None,
           least_percent: int = LEAST_PERCENT) -> list[tuple[int, int]]:
    """Groups among documents, as links from each to the smallest ID of its group.

    The registers propose links; the ``sets``, where given, confirm or refute them.
    """
    left, links = np.arange(len(ids)), []
    while len(left):
        group, queue, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            own = queue.pop()
            near = ss.likely_similar(registers[own], sizes[own], registers[left], sizes[left], least_percent / 100)
            if sets is not None and len(near):
                shared = np.array([common(sets[own], sets[i]) for i in left[near]], np.int64)
                near = near[100 * shared >= least_percent * (sizes[own] + sizes[left[near]] - shared)]
            found = left[near]
            group += found.tolist()
            queue += found.tolist()
            left = np.delete(left, near)
        least = ids[group].min()
        links += [(int(ids[i]), int(least)) for i in group if ids[i] != least]
    return links


def search(table: pa.Table) -> pa.Table:
    """Links within each component: by full sets where the table holds texts, else by the registers it holds."""
    table = table.combine_chunks().sort_by("component")
    ids, component, sets = table["id"].to_numpy(), table["component"].to_numpy(), None
    if "text" in table.column_names:
        sets = [ss.shingles(x) for x in table["text"].cast(pa.binary()).to_pylist()]
        sizes = np.array([len(x) for x in sets])
        registers = np.concatenate([ss.sketch(sets[i:i + 500]) for i in range(0, len(sets), 500)])
    else:
        sizes = table["n"].to_numpy()
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, ss.REGISTERS)
    ends = np.r_[np.flatnonzero(np.diff(component)) + 1, len(ids)].tolist()
    links = []
    for start, end in zip([0, *ends], ends):
        links += linked(ids[start:end], sizes[start:end], registers[start:end], sets and sets[start:end])
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def deal(rows: DataFrame, limit: int) -> DataFrame:
    """Deal ``rows`` (id, component, weight) to tasks of a total weight of about ``limit``.

    Small components share tasks. Those above the limit are cut into blocks, and
    each pair of blocks gets a task, so that any two members meet.
    """
    bins = 2 * groups_for(rows.agg(F.sum("weight")).first()[0] or 0, limit)
    own = F.pmod(F.hash("id"), F.col("blocks"))
    large = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.col("component").alias("task"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    small = F.array(F.struct(F.pmod(F.hash("component"), F.lit(bins)).cast("long").alias("task"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    return (rows.join(rows.groupBy("component").agg(F.sum("weight").alias("size")), "component")
            .withColumn("blocks", F.ceil(2 * F.col("size") / limit).cast("int"))
            .select("id", "component", F.explode(F.when(F.col("blocks") > 2, large).otherwise(small)).alias("at"))
            .select(F.col("id").alias("member"), "component", "at.*"))


def links_within(groups: DataFrame, limit: int, of: DataFrame) -> DataFrame:
    """Search each component of ``groups`` by what ``of`` holds of its members: texts, or sizes and registers."""
    show_package(of)
    return (of.hint("merge").join(deal(groups, limit), F.col("id") == F.col("member")).drop("member")
            .groupBy("task", "low", "high").applyInArrow(search, "a long, b long"))


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of elements that two sorted sets share."""
    place = np.searchsorted(a, b)
    place[place == len(a)] = 0
    return int(np.count_nonzero(a[place] == b))


def find_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return one row per document: id, n_shingles, component_id and kept.

    Two documents are linked when they share at least 75 % of their distinct
    five-word shingles; ``component_id`` is the smallest ID reachable by links,
    and that document stays. A text of fewer words is one shingle. Null and
    empty texts and texts without words link with nothing. Ids are whole
    numbers; rows without one form no links and stay. Rows that repeat an ID
    give a row each.

    Forty bands of six registers miss a pair of exactly 75 % once in 2,500
    times, and more similar ones far less often.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(map_rows(texts, fingerprints, "id long, n long, first long, second long, bands array<long>, registers binary"), "shingle-prints")
    known = prints.where("n > 0 and id is not null")
    classes = known.groupBy("n", "first", "second").agg(F.min("id").alias("head"))
    members = stored(known.drop("bands", "registers").join(classes, ["n", "first", "second"]).select("id", "head"), "shingle-classes")

    heads = known.join(classes.select("head"), F.col("id") == F.col("head"), "left_semi").select("id", "n", F.explode("bands").alias("band"))
    pivots = heads.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").select("band", "pivot")
    around = stored(heads.join(pivots, "band").select("id", F.col("pivot").alias("component"), F.lit(1).alias("weight")).distinct(), "shared-bands")
    clusters = components(links_within(around, TASK_SKETCHES, known.select("id", "n", "registers")))

    weighed = stored(clusters.join(known.groupBy("id").agg(F.max("n").alias("weight")), "id"), "candidate-clusters")
    groups = components(links_within(weighed, TASK_SHINGLES, texts))
    found = (members.distinct().join(groups.withColumnRenamed("id", "head"), "head", "left")
             .select(F.col("id").alias("member"), F.coalesce("component", "head").alias("component")).groupBy("member").agg(F.min("component").alias("component")))
    return (prints.join(found, F.col("id") == F.col("member"), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
