"""Remove lines that occur in several documents, reversibly.

An index of lines has three tables. ``references`` names the documents that hold
each line key, with the line numbers. ``counts`` has the exact number of
documents per key and the smallest of them. ``filters`` has cuckoo filters of
all keys, by shard. When documents are inserted, the filters tell which of their
keys are new for certain; only the others are merged with the exact counts. When
documents are deleted, their references go, the counts of their keys are taken
again, and keys that nobody holds any more leave the filters.

Every operation writes new tables and leaves the old ones as they are, so a
failed one can simply be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm import cuckoo
from curata.llm.common import as_bytes, groups_for, map_groups, map_rows, parts_of, show_package, stored, unused

LEAST_CHARACTERS = 10
SHARD_KEYS = 25_000
COUNTS = "shard int, key binary, n_docs long, first_doc long"
FILTERS = "shard int, filter binary"


def line_key(line: bytes, least: int = LEAST_CHARACTERS) -> bytes | None:
    """128-bit hash of a line without white space at its ends and with A-Z lower-cased; None for short ones."""
    line = line.strip().lower()  # of bytes, both only know ASCII
    if len(line) < least or len(line) < 4 * least and len(line.decode()) < least:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def key_hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)[:, 0] if len(keys) else np.zeros(0, np.uint64)


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def references_of(docs: DataFrame, least: int, id_column: str, text_column: str) -> DataFrame:
    """One row per document and distinct line key, with the numbers of its lines."""

    def make(columns: list[list]) -> list[list]:
        ids, keys, numbers = [], [], []
        for identifier, text in zip(*columns, strict=True):
            found: dict[bytes, list[int]] = {}
            for number, line in enumerate(text.split(b"\n")):
                if (key := line_key(line, least)) is not None:
                    found.setdefault(key, []).append(number)
            ids += [identifier] * len(found)
            keys += found.keys()
            numbers += found.values()
        return [ids, keys, numbers]

    rows = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    return map_rows(rows, make, "doc_id long, key binary, lines array<int>")


def counted(references: DataFrame) -> DataFrame:
    """Documents per key; combined before the shuffle, so a very common line is no burden."""
    return references.groupBy("shard", "key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))


def insert(docs: DataFrame, index: LineIndex | None = None, least: int = LEAST_CHARACTERS, id_column: str = "doc_id",
           text_column: str = "text") -> LineIndex:
    """Add documents that the index doesn't hold yet; without an index, begin one.

    Ids are whole numbers. Rows without an id or text have no references. Rows
    that repeat an id count as one document for keys that they share.
    """
    found = stored(references_of(docs, least, id_column, text_column), "line-references")
    wanted = 4 * groups_for(found.count() + (index.counts.count() if index else 0), SHARD_KEYS)
    if index and wanted > 2 * index.shards:
        index = resharded(index, wanted)
    shards = index.shards if index else wanted
    references = found.withColumn("shard", F.pmod(F.hash("key"), F.lit(shards)))
    fresh = counted(references.dropDuplicates(["doc_id", "key"]) if has_repeats(docs, id_column) else references)
    if index is None:
        counts = stored(fresh, "line-counts")
        return LineIndex(references, counts, stored(new_filters(counts), "line-filters"), shards)

    def seen(key: tuple, frame: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        hashes, known = key_hashes(frame["key"]), np.zeros(len(frame), bool)
        for cells in filters["filter"]:
            known |= cuckoo.contains(np.frombuffer(cells, np.uint16).reshape(-1, cuckoo.CELLS), hashes)
        return frame.assign(known=known)

    show_package(docs)
    probed = stored(fresh.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(seen, COUNTS + ", known boolean"), "line-probes")
    new, maybe = probed.where("not known").drop("known"), probed.where("known").drop("known")
    merged = (index.counts.union(maybe).groupBy("shard", "key")
              .agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc")))
    # Keys that the filters took for known by mistake need a mark too.
    added = new.union(maybe.join(index.counts, ["shard", "key"], "left_anti"))
    return LineIndex(index.references.unionByName(references), stored(merged.union(new), "line-counts"),
                     stored(index.filters.union(new_filters(added)), "line-filters"), shards)


def insert_in_turn(docs: DataFrame, batches: int = 2, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
    """Index documents batch by batch, so that the filters keep most keys of later ones away from the exact counts."""
    index = None
    for batch in range(batches):
        own = docs.where(F.pmod(F.xxhash64(id_column), F.lit(batches)) == batch)
        index = insert(own, index, id_column=id_column, text_column=text_column)
    return index


def resharded(index: LineIndex, shards: int) -> LineIndex:
    """The index in more shards, with filters built anew from the exact counts."""
    shard = F.pmod(F.hash("key"), F.lit(shards))
    counts = stored(index.counts.withColumn("shard", shard), "line-counts")
    return LineIndex(index.references.withColumn("shard", shard), counts, stored(new_filters(counts), "line-filters"), shards)


def has_repeats(docs: DataFrame, id_column: str) -> bool:
    return not docs.groupBy(id_column).count().where("count > 1").isEmpty()


def new_filters(counts: DataFrame) -> DataFrame:
    """A cuckoo filter per shard; each insertion adds its own, sized to its new keys."""

    def make(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [key[0]], "filter": [cuckoo.build(key_hashes(frame["key"])).tobytes()]})

    return map_groups(counts.select("shard", "key"), ["shard"], make, FILTERS)


def delete(index: LineIndex, ids: DataFrame) -> LineIndex:
    """Take documents out again; ``ids`` has their ``doc_id``. The result is as if they had never been inserted."""
    gone = index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select("shard", "key").distinct()
    references = stored(index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(index.references.columns), "line-references")
    again = counted(references.join(gone, ["shard", "key"], "left_semi").dropDuplicates(["doc_id", "key"]))
    counts = stored(index.counts.join(gone, ["shard", "key"], "left_anti").union(again), "line-counts")
    dead = gone.join(counts, ["shard", "key"], "left_anti")

    # A shard has several filters, and a mark in one of them may stand for another key. So they are built anew.
    touched = stored(dead.select("shard").distinct(), "line-shards")
    filters = index.filters.join(touched, "shard", "left_anti").union(new_filters(counts.join(touched, "shard", "left_semi")))
    return LineIndex(references, counts, stored(filters, "line-filters"), index.shards)


def without_repeated_lines(docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text",
                           report: bool = False) -> DataFrame:
    """Return the indexed documents without lines that a document of smaller id holds too.

    All columns and rows stay. Lines shorter than the index's least length stay,
    as do a document's own repetitions. A null text stays null; a text whose
    lines all go becomes empty. With ``report``, ``n_lines`` (before) and
    ``n_dropped`` are added.
    """
    shared = index.counts.where("n_docs > 1").select("shard", "key", "first_doc")
    dropped = (index.references.join(shared, ["shard", "key"]).where("doc_id <> first_doc")
               .groupBy(F.col("doc_id").alias("dropped_from")).agg(F.flatten(F.collect_list("lines")).alias("dropped_lines")))
    holder, lines = unused(docs, "dropped_from"), unused(docs, "dropped_lines")
    dropped = dropped.withColumnsRenamed({"dropped_from": holder, "dropped_lines": lines})
    joined = docs.join(dropped, F.col(id_column) == F.col(holder), "left").drop(holder)
    place = docs.columns.index(text_column)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import LongType, StructType

    schema = StructType(list(docs.schema.fields))
    if report:
        schema = schema.add("n_lines", LongType()).add("n_dropped", LongType())
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch):
                texts, totals, counts = [], [], []
                for text, lines in zip(as_bytes(part.column(place)).to_pylist(), part.column(part.num_columns - 1).to_pylist(), strict=True):
                    totals.append((text or b"").count(b"\n") + 1)
                    counts.append(len(lines or ()))
                    if lines:
                        drop = set(lines)
                        text = b"\n".join([x for i, x in enumerate(text.split(b"\n")) if i not in drop])
                    texts.append(text)
                columns = part.columns[:-1]
                columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
                columns += [pa.array(totals), pa.array(counts)] if report else []
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    show_package(docs)
    return joined.mapInArrow(run, schema)
