"""The trie of conversation prefixes: which conversations share which first turns.

Turns become digests and a conversation the row of its digests. Once
conversations are sorted by these, the members of a prefix are neighbours, and a
prefix of ``d`` turns goes on for as long as neighbours share ``d`` turns or
more. A sparse table of range minima over the shared lengths lets every
candidate prefix search for both ends of its members by itself. All that a node
tells about its subtree follows from running sums between these ends.

The sorted conversations are cut into parts of bounded size, wherever that falls.
Each part also sees the conversation before and the one after it, so that
prefixes which run across a cut are counted once; what their parts hold is added
up.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.common import groups_for, map_groups, stored
from curata.llm.mixing import word_count

PART_ROWS = 20_000  # conversations of one part, about
DIGEST = 16  # bytes that stand for a turn
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per distinct prefix, named by its smallest member (``conv_id``) and its ``depth``.

    ``ends``: conversations that end at a node, as ``conv_ids`` in ascending
    order; a node with very many has several ``piece``s, in order too.
    """

    nodes: DataFrame
    ends: DataFrame


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST:middle * DIGEST] == b[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry ``i`` of level ``k`` is the minimum of the 2 to the power of k values from ``i``."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        last, half = levels[-1], 1 << (len(levels) - 1)
        levels.append(np.minimum(last[:-half], last[half:]))
    return levels


def minimum_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of the values from ``first`` to ``last``, both included, for many ranges at once."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), dtype=table[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] - (1 << k) + 1])
    return out


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share ``depth`` turns with conversation ``at``.

    Value ``i`` of the table's first level is what conversations ``i`` and ``i + 1`` share.
    """
    left, right, n = at.copy(), at.copy(), len(table[0])
    for k in range(len(table) - 1, -1, -1):
        size, values = 1 << k, table[k]
        further = right + size <= n
        further[further] = values[right[further]] >= depth[further]
        right[further] += size
        further = left >= size
        further[further] = values[left[further] - size] >= depth[further]
        left[further] -= size
    return left, right


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a conversation, the empty one first."""
    state, keys = hashlib.sha256(), []
    for start in range(0, len(path) + 1, DIGEST):
        keys.append(state.digest()[:DIGEST])
        state.update(path[start:start + DIGEST])
    return keys


def nodes_of(part: int, rows: pd.DataFrame) -> pd.DataFrame:
    """What one part of the sorted conversations says about its prefixes.

    ``side`` is 0 for the part's own rows, -1 and 1 for its neighbours. Prefixes
    that a neighbour has too get a key, under which the parts are added up.
    """
    before, after = rows[rows.side < 0].path, rows[rows.side > 0].path
    rows = rows[rows.side == 0].sort_values(["path", "conv_id"], ignore_index=True)
    paths, ids, n = rows.path.tolist(), rows.conv_id.to_numpy(), len(rows)
    length = np.array([len(p) // DIGEST for p in paths])
    shared = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
    known = shared_turns(before.iloc[0], paths[0]) if len(before) else -1
    following = shared_turns(paths[-1], after.iloc[0]) if len(after) else -1

    words = running(np.concatenate([*rows.words, []]).astype(np.int64))
    start = running(length)
    first_words = lambda row, turns: words[start[row] + turns] - words[start[row]]
    total = first_words(np.arange(n), length)
    shared_before = np.concatenate([[known], shared])
    all_words, new_words = running(total), running(total - first_words(np.arange(n), np.maximum(shared_before, 0)))
    leaves = running(np.concatenate([shared, [following]]) < length)

    # Candidates are the prefixes at which a conversation ends or two neighbours part.
    table = range_minima(shared)
    at, depth = np.concatenate([np.arange(n), np.arange(1, n)]), np.concatenate([length, shared])
    left, right = extents(table, at, depth)
    (left, bottom), first_at, which = np.unique(np.stack([left, depth]), axis=1, return_index=True, return_inverse=True)
    right, which = right[first_at], which.reshape(-1)
    n_ends = np.bincount(which[:n], minlength=len(left))
    n_branches = np.bincount(which[n:], weights=length[1:] > shared, minlength=len(left)).astype(np.int64)

    # The shorter prefixes above a candidate, down from where its members join others, have the same members.
    edge = np.concatenate([[-1], shared, [-1]])
    levels = bottom - np.maximum(edge[left], edge[right + 1])
    each = np.repeat(np.arange(len(left)), levels)
    depth = bottom[each] - (np.arange(len(each)) - running(levels)[each])
    left, right, ends_here = left[each], right[each], depth == bottom[each]
    above = np.maximum(depth - 1, 0)
    spoken = all_words[right + 1] - all_words[left] - (right - left + 1) * first_words(left, above)
    seen = np.where(left == 0, np.maximum(above, np.minimum(known, length[0])), above)
    distinct = new_words[right + 1] - new_words[left + 1] + total[left] - first_words(left, seen)
    goes_on = (length[left] > depth) & ((left > 0) | (depth >= known))

    order = np.argsort(ids, kind="stable")
    ranks = range_minima(np.argsort(order, kind="stable"))
    smallest = ids[order[minimum_between(ranks, left, right)]]
    parents = ids[order[minimum_between(ranks, *extents(table, left, depth - 1))]]
    # Turns that a row shares with the part before, through the first row, and with the part after, through the last.
    reach_back = np.minimum(known, np.minimum.accumulate(np.concatenate([length[:1], shared])))[left]
    reach_on = np.minimum(following, np.minimum.accumulate(np.concatenate([length[-1:], shared[::-1]]))[::-1])[left]
    first_keys, last_keys = prefix_keys(paths[0]), prefix_keys(paths[-1])

    def keys(depths: np.ndarray) -> list[bytes | None]:
        return [None if k < 0 else first_keys[k] if k <= a else last_keys[k] if k <= b else None
                for k, a, b in zip(depths.tolist(), reach_back.tolist(), reach_on.tolist(), strict=True)]

    ends = np.where(ends_here, n_ends[each], 0)
    return pd.DataFrame({
        "conv_id": smallest, "depth": depth, "n_convs": right - left + 1,
        "n_children": np.where(ends_here, n_branches[each], 0) + goes_on,
        "n_leaves": leaves[right + 1] - leaves[left], "saved_tokens": spoken - distinct,
        "ends": [ids[a:a + k] if k else None for a, k in zip(left.tolist(), ends.tolist(), strict=True)], "part": part,
        "key": keys(depth), "parent_key": keys(depth - 1),
        "parent_conv_id": [p if d else None for p, d in zip(parents.tolist(), depth.tolist(), strict=True)]})


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate([[0], np.cumsum(values)]).astype(np.int64)


def sorted_parts(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation with its turns' digests and words, and the number of its part of the sorted whole."""
    told = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    spoken = turns.select("conv_id", F.struct("turn", "role", F.md5(told).alias("digest"), word_count(F.col("text")).alias("words")).alias("said"))
    if conversations is not None:
        spoken = spoken.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = spoken.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = stored(rows.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words")), "trie-paths")
    parts = groups_for(paths.count(), PART_ROWS)
    return stored(paths.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id()), "trie-parts")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of ``turns`` (conv_id, turn, role, text).

    A node's ``parent_conv_id`` and ``depth - 1`` name its parent; the root has
    depth 0 and no parent. ``n_convs`` counts its members, ``n_children`` and
    ``n_leaves`` its children and the childless nodes of its subtree, itself
    included. ``saved_tokens`` are the words that need no second reading when
    members share what they have in common, over the subtree.

    Turns are ordered by ``turn``, null first, then by role and a digest of the
    text; repeated rows are turns of their own. A null role or text is empty.
    ``conversations`` may name further IDs (``conv_id``) without turns, which end
    at the root. Rows without an ID are left out, further columns too. Without
    any conversation there are no nodes. The digests of one conversation, 16
    bytes a turn, have to fit in a task.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    parts = sorted_parts(turns, conversations)
    order = Window.orderBy("part")  # one row per part
    edges = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    neighbours = edges.selectExpr("part", "stack(2, before, -1, after, 1) as (path, side)").where("path is not null")
    rows = parts.withColumn("side", F.lit(0)).unionByName(neighbours, allowMissingColumns=True)
    id_type = parts.schema["conv_id"].dataType.simpleString()
    found = stored(map_groups(rows, ["part"], lambda key, group: nodes_of(key[0], group),
                              f"conv_id {id_type}, depth long, {', '.join(c + ' long' for c in SUMS)}, ends array<{id_type}>, part int, "
                              f"key binary, parent_key binary, parent_conv_id {id_type}"), "trie-nodes")

    whole, cut = found.where("key is null"), found.where("key is not null")
    joined = stored(cut.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in SUMS],
                                           F.first("parent_key").alias("parent_key")), "trie-joined")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS]
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.drop("parent_conv_id").unionByName(joined, allowMissingColumns=True).where("parent_key is not null").join(parents, "parent_key")
    top = joined.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast(id_type))
    nodes = whole.where("parent_key is null").select(columns).union(below.select(columns)).union(top.select(columns))
    ends = whole.select("conv_id", "depth", "part", "ends").union(
        cut.select("key", "part", "ends").join(joined.select("key", "conv_id", "depth"), "key").select("conv_id", "depth", "part", "ends"))
    return Trie(nodes, ends.where("ends is not null").select("conv_id", "depth", F.col("part").alias("piece"), F.col("ends").alias("conv_ids")))
