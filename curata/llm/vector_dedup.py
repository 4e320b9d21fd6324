"""Link near-duplicate vectors with a product-quantised inverted index.

A coarse quantiser sorts vectors into lists, and a product quantiser encodes what
is left of each in short codes per subspace. A query visits every list that could
hold a vector within reach, adds up table distances of the codes found there, and
keeps every vector that its own coding error could bring within reach. The exact
cosine then decides, so no link is missed.

Equal vectors form one class with a weight. Neighbouring lists form regions, which
are searched in pairs of blocks of bounded size. A block returns counts of links
and its local groups, so no table of pairs is ever made.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.common import groups_for, show_package, stored
from curata.operators.components import components

LEAST_COSINE = 0.93
SAMPLE = 20_000  # vectors that the quantisers are fitted on, at most
LIST_ROWS, MOST_LISTS = 200, 1024
PARTS, CODES = 8, 64  # subspaces, and codes in each
BLOCK_ROWS, BLOCK_BYTES = 1024, 16 << 20  # a block's least rows, and most bytes if it has more rows


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre."""
    return ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)


def k_means(rows: np.ndarray, count: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = rows[random.permutation(len(rows))[:count]]
    for _ in range(rounds):
        own = nearest(rows, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, rows[:, k], len(centres)) for k in range(rows.shape[1])], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Index:
    """Centres of the lists, their regions, and per subspace the centres that codes stand for."""

    lists: np.ndarray
    regions: np.ndarray
    codebooks: np.ndarray

    def encode(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of vectors relative to their lists, the squared lengths of the coded vectors, and how far coding moves each."""
        rest = (rows - self.lists[own]).reshape(len(rows), PARTS, -1)
        codes = np.stack([nearest(rest[:, k], self.codebooks[k]) for k in range(PARTS)], axis=1)
        error = (rest - self.codebooks[np.arange(PARTS), codes]).reshape(rows.shape)
        return codes, ((rows - error) ** 2).sum(1), np.sqrt((error ** 2).sum(1))

    def visits(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and whether each list could hold a vector within ``reach`` of it.

        Vectors of another list lie beyond the plane midway between its centre
        and the own one, so that plane must be within reach.
        """
        squares = (self.lists ** 2).sum(1)
        distance = squares - 2 * rows @ self.lists.T
        own = distance.argmin(1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.lists @ self.lists.T, 0))
        return own, distance - distance.min(1, keepdims=True) <= 2 * reach * apart[own] + 1e-6


def regions_of(centres: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Region of each list. Lists are halved along their main direction, until ``count`` regions hold about equally many vectors."""
    regions, open_parts = np.zeros(len(centres), np.int64), [(np.arange(len(centres)), 0, count)]
    while open_parts:
        lists, first, count = open_parts.pop()
        if count == 1 or len(lists) == 1:
            regions[lists] = first
            continue
        around = centres[lists] - centres[lists].mean(0)
        lists = lists[np.argsort(around @ np.linalg.svd(around, full_matrices=False)[2][0], kind="stable")]
        total, left = np.cumsum(sizes[lists]), count // 2
        cut = int(np.clip(np.searchsorted(total, total[-1] * left / count) + 1, 1, len(lists) - 1))
        open_parts += [(lists[:cut], first, left), (lists[cut:], first + left, count - left)]
    return regions


def fit(sample: np.ndarray, lists: int, regions: int = 1, seed: int = 3) -> Index:
    random = np.random.default_rng(seed)
    centres = k_means(sample, lists, random)
    own = nearest(sample, centres)
    rest = (sample - centres[own]).reshape(len(sample), PARTS, -1)
    return Index(centres, regions_of(centres, np.bincount(own, minlength=len(centres)), regions), np.stack([np.resize(k_means(rest[:, k], CODES, random), (CODES, rest.shape[2])) for k in range(PARTS)]))


def vectors_of(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A list column of equally long vectors as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.sqrt((found ** 2).sum(1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers throughout, all finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_block(index: Index, ids: np.ndarray, weights: np.ndarray, rows: np.ndarray, inside: np.ndarray, asking: np.ndarray, both: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector within one pair of blocks of a region, and the smallest ID it is connected to here.

    ``inside`` and ``asking`` number the rows stored here and the queries. A link
    is counted for the query, and where ``both`` is set for the other vector too,
    which then doesn't ask in the query's region.
    """
    links, group = np.zeros(len(ids), np.int64), ids.copy()
    reach = np.sqrt(2 - 2 * least)
    own = nearest(rows[inside], index.lists)
    codes, squares, error = index.encode(rows[inside], own)
    bound = (reach + error + 1e-9) ** 2 - squares - 1
    _, visited = index.visits(rows[asking], reach)
    to_lists = rows[asking] @ index.lists.T
    pairs = []
    for k, query in enumerate(asking):
        found = np.flatnonzero(visited[k, own])
        table = (index.codebooks @ rows[query].reshape(PARTS, -1, 1))[:, :, 0]
        found = found[-2 * (to_lists[k, own[found]] + table[np.arange(PARTS), codes[found]].sum(1)) <= bound[found]]
        near = inside[found]
        near = near[(rows[near] @ rows[query] >= least) & (ids[near] != ids[query])]
        links[query] += weights[near].sum()
        if both[query]:
            links[near] += weights[query]
        if len(near):
            pairs.append((np.full(len(near), query), near))
    if pairs:
        a, b = map(np.concatenate, zip(*pairs, strict=True))
        while True:
            before = group.copy()
            np.minimum.at(group, a, before[b])
            np.minimum.at(group, b, group[a])
            if (group == before).all():
                break
    return links, group


def link_vectors(table: DataFrame, least: float = LEAST_COSINE, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """Return one row per vector: id, n_links, component_id and kept.

    Vectors with equal labels are linked when their cosine is at least
    ``least``. Null labels, null, empty and zero vectors and those with null or
    non-finite numbers link with nothing, nor do vectors of different lengths.
    ``n_links`` counts the vectors linked directly, copies included;
    ``component_id`` is the smallest ID reachable. Ids are distinct whole
    numbers; rows without one form no links.

    The quantisers are fitted on up to ``SAMPLE`` vectors, drawn by a hash of
    their IDs; all vectors are indexed. Exactly the links that exist are found.
    """
    vector = F.col(vector_column)
    valid = table.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable(vector)).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), vector.cast("array<double>").alias("vector"))
    classes = stored(valid.groupBy("label", "vector").agg(F.min("id").alias("head"), F.count("*").alias("weight")), "vector-classes")
    count, longest = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = table.select(F.col(id_column).alias("given"), F.col(id_column).cast("long").alias("id"))
    if not count:
        return rows.select(F.col("given").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    padded = F.concat("vector", F.array_repeat(F.lit(0.0), -(-longest // PARTS) * PARTS - F.size("vector")))
    vectors = classes.select("head", "weight", F.concat_ws(":", F.size("vector"), "label").alias("label"), padded.alias("vector"))
    sample = vectors.orderBy(F.xxhash64("head"), "head").limit(SAMPLE).select("vector").toArrow()
    # Blocks grow with the square root of the largest label, so that both their number and their size stay moderate.
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    block = int(np.clip(32 * largest ** 0.5, BLOCK_ROWS, max(BLOCK_ROWS, BLOCK_BYTES // (8 * longest))))
    index = fit(vectors_of(sample["vector"], len(sample)), int(np.clip(count // LIST_ROWS, 1, MOST_LISTS)), groups_for(largest, block))

    def visits(batches):
        for batch in batches:
            if batch.num_rows:
                own, visited = index.visits(vectors_of(batch["vector"], batch.num_rows), np.sqrt(2 - 2 * least))
                home = index.regions[own]
                # Of two regions, the vectors of the lower one ask in the higher one.
                asked = [np.unique(index.regions[lists]) for lists in visited]
                asked = [regions[regions >= first].tolist() for regions, first in zip(asked, home, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(asked, pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "home", "asked"])

    show_package(table)
    visited = stored(vectors.mapInArrow(visits, "head long, weight long, label string, vector array<double>, home int, asked array<int>"), "vector-regions")
    # A region's vectors and its queries are both dealt into blocks; each pair of blocks is one group.
    sizes = visited.select("label", "home", F.explode("asked").alias("region")).groupBy("label", "region").agg(
        F.ceil(F.count_if(F.col("home") == F.col("region")) / block).cast("int").alias("stored_blocks"), F.ceil(F.count("*") / block).cast("int").alias("query_blocks"))
    sizes = stored(sizes.where("stored_blocks > 0"), "vector-blocks")
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    one = lambda blocks: F.array(F.pmod(F.hash("head"), F.col(blocks)))
    queries = visited.withColumn("region", F.explode("asked")).join(sizes, ["label", "region"])
    homes = visited.withColumn("region", F.col("home")).join(sizes, ["label", "region"])
    columns = ["label", "region", "s", "q", "head", "weight", "vector", "home"]
    dealt = (queries.withColumn("q", F.explode(one("query_blocks"))).withColumn("s", F.explode(every("stored_blocks"))).select(*columns, F.lit(False).alias("stored"))
             .union(homes.withColumn("s", F.explode(one("stored_blocks"))).withColumn("q", F.explode(every("query_blocks"))).select(*columns, F.lit(True).alias("stored"))))

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, inside = group["head"].to_numpy(), group["stored"].to_numpy(zero_copy_only=False)
        both = group["home"].to_numpy() != group["region"].to_numpy()
        links, least_id = search_block(index, ids, group["weight"].to_numpy(), vectors_of(group["vector"], len(group)), np.flatnonzero(inside),
                                       np.flatnonzero(~inside), both, least)
        linked = (links > 0) | (least_id != ids)
        return pa.table({"head": ids[linked], "links": links[linked], "least": least_id[linked]})

    found = stored(dealt.groupBy("label", "region", "s", "q").applyInArrow(search, "head long, links long, least long"), "vector-links")
    groups = components(found.select(F.col("head").alias("a"), F.col("least").alias("b"))).withColumnRenamed("id", "head")
    totals = found.groupBy("head").agg(F.sum("links").alias("links"))
    classes_found = classes.join(totals, "head", "left").join(groups, "head", "left").select(
        F.col("label"), F.col("vector"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "head").alias("component"))
    members = valid.join(classes_found, ["label", "vector"]).select(F.col("id").alias("member"), "n_links", "component")
    return rows.join(members, F.col("id") == F.col("member"), "left").select(
        F.col("given").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))
