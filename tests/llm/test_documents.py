"""Operators on documents against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm import cuckoo, exact_dedup, line_dedup, mixing, near_dedup, packing, quality
from curata.llm import setsketch as ss

SCHEMA = "doc_id long, text string, source string, size string, component string"
ODD = ["", None, "   \t\n ", "one", "same  text\there", "same text here", "a long line of text\nshort\nA LONG line of text ",
       "another one\na long line of text", "é" * 9 + "\n" + "é" * 9, "é" * 10, "é" * 10 + " ", "x " * 40_000, "word\n" * 3_000]


def docs_of(spark, texts, repeat=1):
    """Rows with columns whose names clash with those that operators add."""
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows * repeat, SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_exact_copies(spark):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in ODD]
    found = by_id(exact_dedup.find_copies(docs_of(spark, ODD)))
    assert len(found) == len(ODD)
    for i, text in enumerate(normal):
        r = found[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (normal.index(text), normal.count(text), normal.index(text) == i)
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_combine_and_texts_compare_by_chunks():
    text = bytes(np.random.default_rng(1).integers(33, 127, 200_000, dtype=np.uint8))
    whole, length, _ = exact_dedup.fingerprint(text)
    left, right = text[:65_536], text[65_536:131_072]
    last = text[131_072:131_072 + 60_000]
    both = exact_dedup.combine(exact_dedup.chunk_print(left), exact_dedup.chunk_print(right), len(right))
    three = exact_dedup.combine(both, exact_dedup.chunk_print(last), len(last))
    assert exact_dedup.fingerprint(left + right + last)[0] == three[0] << 31 | three[1]
    assert length == len(text) and exact_dedup.fingerprint(text[::-1])[0] != whole
    assert exact_dedup.same_text(text + b" a", text + b"\n\t a") and not exact_dedup.same_text(text + b"a", text + b" a")


def test_texts_with_one_fingerprint_by_chance_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "fingerprint", lambda text: (1, 4, hashlib.sha256(text).hexdigest()))
    found = by_id(exact_dedup.find_copies(docs_of(spark, ["aaaa", "bbbb", "aaaa", "bbbb"])))
    assert [found[i]["keep_id"] for i in range(4)] == [0, 1, 0, 1]


def plain_line_dedup(texts):
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 10 or min(holders[key(line)]) == i
    return ["\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t in enumerate(texts)]


def test_repeated_lines_go(spark):
    docs = docs_of(spark, ODD)
    kept = line_dedup.without_repeated_lines(docs, line_dedup.insert(docs))
    assert kept.columns == docs.columns
    found = by_id(kept)
    assert [found[i]["text"] or "" for i in range(len(ODD))] == plain_line_dedup(ODD)
    assert found[1]["text"] is None and found[0]["size"] == "clash"


def test_line_index_is_reversible(spark):
    docs = docs_of(spark, ODD)
    old, new = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    counts = lambda index: sorted(map(tuple, index.counts.select("key", "n_docs", "first_doc").collect()))
    before = line_dedup.insert(old)
    both = line_dedup.insert(new, before)
    assert counts(both) == counts(line_dedup.insert(docs))
    assert counts(line_dedup.delete(both, new)) == counts(before)


def test_deletion_keeps_live_keys_that_share_a_mark(spark):
    lines = [f"made-up line {i}" for i in range(3_000)]
    of_key, same = {line_dedup.line_key(x.encode()): x for x in lines}, defaultdict(list)
    for r in line_dedup.insert(docs_of(spark, ["\n".join(lines)])).counts.collect():
        mark = cuckoo.marks_and_buckets(np.frombuffer(r["key"], np.uint64)[:1], 1)[0][0]
        same[r["shard"], mark].append(of_key[bytes(r["key"])])
    live, dead = next(x for x in same.values() if len(x) > 1)[:2]
    others = [f"another made-up line {i}" for i in range(800)]  # so that the second filters have many buckets
    docs = docs_of(spark, [live, "\n".join([dead, *others]), live])
    index = None
    for i in range(2):
        index = line_dedup.insert(docs.where(f"doc_id = {i}"), index)
    index = replace(index, filters=index.filters.orderBy(F.length("filter")).coalesce(1))  # the first insertion's come first
    index = line_dedup.insert(docs.where("doc_id = 2"), line_dedup.delete(index, docs.where("doc_id = 1")))
    assert [(r["n_docs"], r["first_doc"]) for r in index.counts.collect()] == [(2, 0)]


def test_filters_decide_which_keys_meet_the_counts(spark, monkeypatch):
    docs = docs_of(spark, [f"a line that many hold\nline {i} of its own\nanother that many hold" for i in range(30)])
    counts = lambda index: sorted(tuple(r) for r in index.counts.select("key", "n_docs", "first_doc").collect())
    right = counts(line_dedup.insert(docs))
    assert counts(line_dedup.insert_in_turn(docs, 3)) == right
    # Blind filters take every key for new, and its counts are never merged.
    monkeypatch.setattr(line_dedup, "new_filters", lambda counts: line_dedup.map_groups(
        counts.select("shard").distinct(), ["shard"], lambda key, frame: frame.assign(filter=cuckoo.build(np.zeros(0, np.uint64)).tobytes()), line_dedup.FILTERS))
    assert len(counts(line_dedup.insert_in_turn(docs, 3))) > len(right)


def test_shards_of_the_index_grow(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 20)
    docs = docs_of(spark, [f"line {i} of its own\na line that many hold\nline {i % 7} of seven lines" for i in range(60)])
    first = line_dedup.insert(docs.where("doc_id < 5"))
    grown = line_dedup.insert(docs.where("doc_id >= 5"), first)
    assert grown.shards > 2 * first.shards
    found = by_id(line_dedup.without_repeated_lines(docs, grown))
    assert [found[i]["text"] for i in range(60)] == plain_line_dedup([r["text"] for r in docs.orderBy("doc_id").collect()])


def test_columns_with_the_names_of_helpers(spark):
    docs = docs_of(spark, ODD).selectExpr("doc_id", "text", "source as dropped_from", "source as dropped_lines", "source as label", "source as sampled")
    found = by_id(line_dedup.without_repeated_lines(docs, line_dedup.insert(docs), report=True))
    assert [found[i]["text"] or "" for i in range(len(ODD))] == plain_line_dedup(ODD)
    assert [found[i]["n_lines"] for i in range(len(ODD))] == [(t or "").count("\n") + 1 for t in ODD]
    kept = [x.count("\n") + 1 if x else 0 for x in plain_line_dedup(ODD)]
    assert all(found[i]["n_dropped"] == found[i]["n_lines"] - n for i, n in enumerate(kept) if n)
    assert quality.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))["out"][-1] > 10


def test_cuckoo_filter():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5_000).astype(np.uint64)
    cells = cuckoo.build(keys[:4_000])
    assert cuckoo.contains(cells, keys[:4_000]).all() and cuckoo.contains(cells, keys[4_000:]).mean() < 0.01
    less = cuckoo.remove(cells, keys[:2_000])
    assert cuckoo.contains(less, keys[2_000:4_000]).all() and cuckoo.contains(less, keys[:2_000]).mean() < 0.01
    assert not cuckoo.contains(cuckoo.build(keys[:0]), keys).any()


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 5)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [5.0, 2.0, 1.0]).collect()}
    assert found["a"] == 30 and found[None] == 15
    assert found["b"] == pytest.approx(2 * found["c"]) and sum(found.values()) == pytest.approx(2015)


def test_mix_meets_its_targets_and_agrees_with_its_report(spark):
    random = np.random.default_rng(3)
    docs = docs_of(spark, ["w " * int(n) for n in random.integers(1, 60, 400)] + ODD)
    report = mixing.mix_report(docs, [5.0, 2.0, 1.0]).collect()
    again = mixing.mix_report(docs.repartition(7), [5.0, 2.0, 1.0]).collect()
    assert sorted(report) == sorted(again) and len(report) == docs.count()
    taken = {r["doc_id"]: r["taken"] for r in report}
    mixed = defaultdict(int)
    for r in mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect():
        mixed[r["doc_id"]] += len((r["text"] or "").split())
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in mixed.items() if v}
    assert all(r["taken"] <= 3 * r["size"] for r in report)


def test_sources_come_near_their_targets_whatever_their_weights(spark):
    # Made-up texts; half of them are mostly punctuation, which gives the least quality weight.
    texts = [("!! ?? " * 6 if i % 2 else "some plain words ") + "w " * (i % 9) for i in range(6_000)]
    docs = docs_of(spark, texts)
    report = mixing.mix_report(docs, [5.0, 2.0, 1.0]).collect()
    taken, target = defaultdict(int), {}
    for r in report:
        source = None if r["doc_id"] % 5 == 4 else r["doc_id"] % 3
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert len(target) == 4 and all(abs(taken[s] - t) < 10 for s, t in target.items())


def test_key_ranges_are_even(spark):
    rows = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0.1, 0.1 + id / 45000) as weight")
    keys = rows.withColumn("key", mixing.sampling_key(F.col("id"), F.col("weight"), 1))
    classes = keys.crossJoin(F.broadcast(keys.agg(mixing.weight_classes().alias("classes"))))
    ranges = classes.groupBy(F.floor(mixing.share_below(F.col("key"), F.col("classes")) * 20)).count().collect()
    assert len(ranges) == 20 and 1_700 < min(r["count"] for r in ranges) and max(r["count"] for r in ranges) < 2_300
    assert keys.select("key").distinct().count() == 40_000


def test_words_of_any_letters_before_marks_have_the_tokenizer_s_ids():
    tokens, random = packing.WordTokens(packing.default_tokenizer()), np.random.default_rng(8)
    letters = [chr(c) for c in range(0x3000) if chr(c).isalpha()]
    texts = ["T\u00dcRK\u0130YE CUMHUR\u0130YET\u0130. \u0130, x", *("a" + c + m for c in letters for m in ".!"),
             *(" ".join("".join(random.choice(letters, 4)) + random.choice(["", ".", "?!", ":"]) for _ in range(8)) for _ in range(500))]
    assert [t for t in texts if tokens.encode(t) != tokens.ids_of(t)] == []


def test_pieces_hold_the_tokenizer_s_ids_and_pack_without_gaps(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, "It's 12 o'clock, they've said.\x1cÉté\u00a0e\u0301 Σας", "<|endoftext|> a", "long " * 9_000]
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs_of(spark, texts, 2), path, 512).collect()
    own, bins = defaultdict(set), defaultdict(list)
    for p in pieces:
        own[p["doc_id"]].add((p["start"], p["length"], p["ids_crc32"]))
        bins[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert own[i] == {(k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())) for k in range(0, len(ids), 512)}
    for parts in bins.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_search_empties_bins():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    start = np.array([0, 0, 1, 1, 2, 2])  # 8, 6 and 6 of 10; two bins would do
    found = packing.search(lengths, start, 10)
    assert len(set(found.tolist())) == 2 and np.bincount(found, lengths).max() <= 10


def test_exchanges_try_all_pieces_of_a_bin():
    # Only the last two pieces of the second bin fill the first one's gap; it then takes the rest of the third's.
    own = np.array([1] * 70 + [7, 13])
    given, back = packing.best_step(own, np.array([0]), np.array([20]), 200)
    assert sorted(own[given].tolist()) == [7, 13] and back == 0
    lengths = np.random.default_rng(6).integers(900, 1_500, 600)
    first = packing.best_fit(lengths, 4_096)
    found = packing.search(lengths, first, 4_096)
    fills = np.bincount(found, lengths)
    assert np.count_nonzero(fills) < len(set(first.tolist())) and fills.max() <= 4_096 and fills.sum() == lengths.sum()


def plain_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(spark, monkeypatch):
    random = np.random.default_rng(4)
    base = [f"w{k}" for k in random.integers(0, 500, 150)]
    texts = [*ODD]
    for n in range(40):  # made-up copies with a few changed words, near the limit of 75 %
        copy = list(base)
        for k in random.integers(0, 150, n % 8):
            copy[k] = f"x{n}"
        texts.append(" ".join(copy))
    sets = [plain_shingles(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and group[j] < group[i] and 100 * len(a & b) >= 75 * len(a | b):
                    group[i], changed = group[j], True
    for texts_at_once, sketches in ((near_dedup.TASK_SHINGLES, near_dedup.TASK_SKETCHES), (900, 8)):  # whole groups, then groups dealt into blocks
        monkeypatch.setattr(near_dedup, "TASK_SHINGLES", texts_at_once)
        monkeypatch.setattr(near_dedup, "TASK_SKETCHES", sketches)
        found = by_id(near_dedup.find_near_copies(docs_of(spark, texts)))
        assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
        assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_bands_shared_by_chance_do_not_chain_texts():
    random = np.random.default_rng(6)
    words = lambda n: " ".join(map(str, random.integers(0, 10**9, n)))
    passage, pair = words(180), words(200)
    # Made-up texts that share a passage, 40 % of what two of them hold, and two that are near copies.
    sets = [ss.shingles(f"{passage} {words(130)}".encode()) for _ in range(400)] + [ss.shingles(f"{pair} {words(9)}".encode()) for _ in range(2)]
    registers = ss.sketch(sets)
    bands = ss.bands(registers)[:400]
    shared = sum(len(set(column)) < len(column) for column in bands.T.tolist())
    assert shared > 30  # nearly every band holds texts that are no near copies
    assert near_dedup.linked(np.arange(402), np.array([len(x) for x in sets]), registers) == [(401, 400)]


def test_word_hashes_of_huge_texts_and_words(monkeypatch):
    text = b"alpha beta " * 500 + b"z" * 700 + b" omega"
    plain = ss.word_hashes(text)
    monkeypatch.setattr(ss, "SPELL", 4_096)
    cut = ss.word_hashes(text)
    assert len(plain) == len(cut) == 1_002 and plain[0] == cut[0] and plain[-1] == cut[-1]


def test_quality_of_held_out_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "PASSES", 150)
    random = np.random.default_rng(5)
    words = lambda: ["".join(chr(97 + k) for k in random.integers(0, 26, 5)) for _ in range(60)]
    texts = [" ".join(w + "!!" if i % 3 == 0 else w for w in words()) for i in range(300)] + ODD
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    found = by_id(quality.score_documents(docs, model))
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(found[i]["score"] >= 0.5) == (i % 3 != 0) for i in held]) > 0.95
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found.values())
    kept = quality.keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns and set(by_id(kept)) == {i for i, r in found.items() if r["score"] >= 0.5}


def test_empty_tables(spark):
    docs = docs_of(spark, ODD).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_dedup.find_copies(docs), line_dedup.without_repeated_lines(docs, line_dedup.insert(docs)),
                   mixing.mix_sources(docs, [1.0]), near_dedup.find_near_copies(docs),
                   packing.pack_documents(docs, packing.default_tokenizer()), quality.score_documents(docs, quality.fit(docs, labels))):
        assert result.count() == 0
