"""The chain of corpus stages on small documents made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from curata.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus() -> list[tuple]:
    """Prose, copies of it, lines that many share, rows without text and one row that comes twice."""
    random = np.random.default_rng(9)
    words = [["".join(chr(97 + k) for k in random.integers(0, 26, 5)) for _ in range(80)] for _ in range(40)]
    texts = [" ".join(w) + "\nthis line is in every document" for w in words]
    texts += [texts[0], " ".join([*words[1], "more"]), "", None, "  \n "]
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[7]]


def test_stages_keep_what_they_should(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "PASSES", 3)
    monkeypatch.setattr(corpus_pipeline, "LEAST_QUALITY", 0.0)
    base, rows = str(tmp_path), corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
        kept[name] = sorted(map(tuple, docs.select("doc_id", *(["text"] if "text" in docs.columns else [])).collect()), key=str)
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert len(kept["quality"]) == len(kept["line_dedup"]) == len(rows)
    assert sum("in every document" in (t or "") for _, t in kept["line_dedup"]) == 1
    assert {r[0] for r in kept["near_dedup"]} == set(range(45)) - {41}
    assert not {40, 42, 43, 44} & {r[0] for r in kept["mixing"]} and {r[0] for r in kept["packing"]} == {r[0] for r in kept["mixing"]}
    whole = corpus_pipeline.run(spark, base)
    assert sorted(r[0] for r in whole.select("doc_id").collect()) == [r[0] for r in sorted(kept["packing"])]


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
