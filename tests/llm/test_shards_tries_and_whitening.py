"""Sharding, conversation prefixes and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from curata.llm import bidiagonal, prefix_trie, queries, sharding, whitening

TURNS = "conv_id long, turn long, role string, text string, depth string, key string, part string"


def plain_trie(told: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by listing the members of each prefix."""
    members = defaultdict(set)
    for c, turns in told.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[x] for x in children[prefix]) or 1
        saved[prefix] = (len(members[prefix]) - 1) * words + sum(saved[x] for x in children[prefix])
    digest = lambda prefix: hashlib.sha256(",".join(str(c) for c in sorted(members[prefix]) if len(told[c]) == len(prefix)).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p], digest(p)) for p, m in members.items()}


def random_turns(seed: int, conversations: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that share many first turns; some have none, some are equal, one is long."""
    rng = np.random.default_rng(seed)
    told = {int(c): [(str(rng.choice(["user", ""])), " ".join("abc"[:rng.integers(0, 3)])) for _ in range(rng.integers(0, 6))]
            for c in rng.permutation(conversations * 3)[:conversations]}
    first = min(told)
    return told | {10_000 + i: told[first] + [("user", "x y")] * 3 for i in range(conversations // 3)} | {20_000: [("a", "b c")] * 200}


@pytest.mark.parametrize("part_rows", [3, 20_000])
def test_prefixes_equal_a_listing_of_all_members(spark, monkeypatch, part_rows):
    monkeypatch.setattr(prefix_trie, "PART_ROWS", part_rows)
    told = random_turns(part_rows, 60)
    rows = [(c, i, r or None, t or None, "clash", "clash", "clash") for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", "", "", ""))
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    found = queries.describe_prefixes(turns, ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})
    assert {tuple(r) for r in found} == plain_trie(told)


def test_ties_and_repeated_turns_give_one_order(spark):
    rows = [(1, 5, "b", "x"), (1, None, "z", "first"), (1, 5, "a", "y"), (1, 5, "a", "y"), (2, 0, "z", "first"), (2, 1, "a", "y")]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).nodes.collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in nodes) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1), (4, 1, 1)]


def test_empty_tables(spark):
    assert queries.describe_prefixes(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long")).collect() == []
    assert sharding.shard_rows(spark.createDataFrame([], "a int"), 8).collect() == []
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>"), 4).collect() == []


@pytest.mark.parametrize("run_rows", [7, 100_000])
def test_shards_hold_every_row_once_in_gapless_slots(spark, monkeypatch, run_rows):
    monkeypatch.setattr(sharding, "RUN_ROWS", run_rows)
    rows = [(None if i % 7 == 0 else i // 2, "x" * (i % 5), "clash", -1) for i in range(403)]
    docs = spark.createDataFrame(rows, "id int, text string, count string, slot int").repartition(5)
    found = sharding.shard_rows(docs, 8).collect()
    assert sorted((r["id"] is None, r["id"] or 0, r["text"]) for r in found) == sorted((a is None, a or 0, b) for a, b, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [50] * 5 + [51] * 3
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shard_files_hold_neighbouring_slots_in_order(spark):
    path = sharding.write_shards(spark.range(500), 4)
    found = spark.read.parquet(path).where("shard = 2").selectExpr("slot", "input_file_name() as file").collect()
    files = defaultdict(list)
    for r in found:
        files[r["file"]].append(r["slot"])
    assert all(x == list(range(x[0], x[0] + len(x))) for x in files.values()) and len(found) == 125


def test_communication_matrix_keeps_all_totals_and_is_uniform():
    rng = np.random.default_rng(3)
    blocks, shards = [0, 5, 17, 1, 77], [34, 33, 33]
    drawn = [sharding.communication_matrix(blocks, shards, rng) for _ in range(4_000)]
    assert all(m.sum(axis=1).tolist() == blocks and m.sum(axis=0).tolist() == shards for m in drawn)
    sent = np.array([m[2, 0] for m in drawn])
    chances = [math.comb(34, k) * math.comb(66, 17 - k) / math.comb(100, 17) for k in range(18)]
    assert np.abs(np.bincount(sent, minlength=18) / len(sent) - chances).max() < 0.03
    large = [sharding.hypergeometric(10 ** 11, 7 * 10 ** 11, 10 ** 6, rng) for _ in range(200)]
    assert abs(np.mean(large) - 125_000) < 120 and 250 < np.std(large) < 420


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(200, 12)), np.eye(9), np.diag([3.0, 3, 3, 1, 0, 0]), np.ones((4, 1)),
    np.random.default_rng(2).normal(size=(300, 8)) * 10.0 ** -np.arange(8), np.tile(np.random.default_rng(4).normal(size=(90, 5)), 3)])
def test_singular_values_and_vectors(rows):
    r = np.linalg.qr(rows, mode="r")
    diagonal, upper, v = bidiagonal.bidiagonalise(r)
    squares, expected = bidiagonal.dqds(diagonal, upper), np.linalg.svd(rows, compute_uv=False) ** 2
    some = squares[squares > squares[0] * 1e-22]
    assert np.allclose(some, expected[:len(some)], rtol=1e-12) and np.allclose(squares, expected, atol=1e-12 * expected[0])
    w = v @ bidiagonal.singular_vectors(diagonal, upper, some)
    assert np.allclose(w.T @ w, np.eye(len(some)), atol=1e-10)
    assert np.allclose(rows.T @ rows @ w, w * some, atol=1e-10 * squares[0])


def test_whitened_vectors_are_uncorrelated_and_deviations_exact(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 64).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1, None, 2, 3, 4, 5], ""), (902, [], ""), (903, [7], "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, vector string").repartition(20)
    found = whitening.whiten(vectors, 4).toPandas()
    assert len(found) == 300 * 4 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    y = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(y), np.abs(expected), atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((300 * int(c) - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == exact


def test_whitening_of_floats_and_of_equal_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 5.0]), (3, [0.0, float("nan")]), (4, [float("inf"), 0.0]), (5, [4.0, 4.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 32).toPandas()
    assert sorted(set(found.vec_id)) == [1, 2, 5] and set(found.component) == {1, 2} and found.identity_error.max() < 1e-12
    assert whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0])], "vec_id long, embedding array<double>"), 3).count() == 0
