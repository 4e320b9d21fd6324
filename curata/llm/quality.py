"""Score the quality of whole documents with a small convolutional network over bytes.

A document is cut into overlapping chunks that cover it from end to end. Learned
filters slide over the bytes of a chunk; the maximum of each filter describes the
chunk. A second layer turns these maxima into signs of good or bad text, whose
maxima over all chunks are combined into one probability. Training runs in numpy
on a sample of bounded size; scoring runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.common import as_bytes, map_rows, parts_of, show_package

CHUNK, STEP = 512, 384  # bytes of a chunk, and from one chunk to the next
WIDTH, STRIDE = 8, 4  # bytes of a filter, and from one position to the next
SIZE, FILTERS, SIGNS = 8, 32, 16  # numbers per byte, filters, signs
SAMPLE_PER_CLASS = 2000  # training documents of each label, at most
SAMPLE_BYTES = 64 << 20  # text of one label in the training sample, at most
LONGEST = 1 << 20  # bytes of a text that may take part in it
PASSES, BATCH, RATE = 700, 64, 0.004
HELD_OUT_PARTS = 5

Model = dict[str, np.ndarray]


def chunks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts as rows of bytes, how full each is, and the first row of each text.

    The last chunk ends where the text ends; short and empty texts are padded with zeros.
    """
    starts = [[*range(0, len(t) - CHUNK, STEP), len(t) - CHUNK] if len(t) > CHUNK else [0] for t in texts]
    rows = np.zeros((sum(map(len, starts)), CHUNK), np.uint8)
    fill, first, at = np.ones(len(rows), np.float32), np.zeros(len(texts), np.int64), 0
    for i, (text, begins) in enumerate(zip(texts, starts, strict=True)):
        data, first[i] = np.frombuffer(text, np.uint8), at
        if len(data) < CHUNK:
            rows[at, :len(data)], fill[at] = data, len(data) / CHUNK
        else:
            rows[at:at + len(begins)] = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[begins]
        at += len(begins)
    return rows, fill, first


def filter_values(model: Model, rows: np.ndarray) -> np.ndarray:
    """Value of each filter at each position of each chunk."""
    half = STRIDE * SIZE
    blocks = model["bytes"][rows].reshape(-1, half)
    left = (blocks @ model["filters"][:half]).reshape(len(rows), -1, FILTERS)
    right = (blocks @ model["filters"][half:]).reshape(len(rows), -1, FILTERS)
    return left[:, :-1] + right[:, 1:]


def signs_of(model: Model, most: np.ndarray, fill: np.ndarray) -> np.ndarray:
    features = np.concatenate([np.maximum(most, 0), fill[:, None], np.ones((len(fill), 1), np.float32)], axis=1)
    return np.maximum(features @ model["signs"], 0)


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -40, 40)))


def score(model: Model, texts: list[bytes], rows_at_once: int = 1024) -> np.ndarray:
    """Probability of label 1 for each text."""
    rows, fill, first = chunks_of(texts)
    signs = np.concatenate([signs_of(model, filter_values(model, rows[i:i + rows_at_once]).max(1), fill[i:i + rows_at_once])
                            for i in range(0, len(rows), rows_at_once)])
    return probability(np.maximum.reduceat(signs, first) @ model["out"][:-1] + model["out"][-1])


def new_model(random: np.random.Generator) -> Model:
    draw = lambda scale, *shape: (random.standard_normal(shape) * scale).astype(np.float32)
    model = {"bytes": draw(1, 256, SIZE), "filters": draw((WIDTH * SIZE) ** -0.5, WIDTH * SIZE, FILTERS),
             "signs": draw(FILTERS ** -0.5, FILTERS + 2, SIGNS), "out": draw(SIGNS ** -0.5, SIGNS + 1)}
    model["bytes"][0] = 0
    return model


def gradients(model: Model, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> Model:
    """Of the weighted log loss. Only the positions that gave a maximum take part."""
    rows, fill, first = chunks_of(texts)
    values = filter_values(model, rows)
    place = values.argmax(1)
    most = np.take_along_axis(values, place[:, None], 1)[:, 0]
    signs = signs_of(model, most, fill)
    ends = np.r_[first[1:], len(rows)]
    chosen = np.array([a + signs[a:b].argmax(0) for a, b in zip(first, ends, strict=True)])  # chunk of each text and sign
    top = signs[chosen, np.arange(SIGNS)]
    error = ((probability(top @ model["out"][:-1] + model["out"][-1]) - labels) * weights).astype(np.float32) / len(texts)
    out = np.r_[error @ top, error.sum()].astype(np.float32)
    by_sign = np.zeros_like(signs)
    np.add.at(by_sign, (chosen, np.arange(SIGNS)), error[:, None] * model["out"][:-1] * (top > 0))
    features = np.concatenate([np.maximum(most, 0), fill[:, None], np.ones((len(fill), 1), np.float32)], axis=1)
    by_filter = (by_sign @ model["signs"][:FILTERS].T) * (most > 0)
    at = place[:, :, None] * STRIDE + np.arange(WIDTH)
    window = rows[np.arange(len(rows))[:, None, None], at]  # chunk, filter, byte of the filter
    seen = model["bytes"][window].reshape(len(rows), FILTERS, -1)
    to_bytes = by_filter[:, :, None, None] * model["filters"].T.reshape(1, FILTERS, WIDTH, SIZE)
    flat, table = window.ravel(), to_bytes.reshape(-1, SIZE)
    by_byte = np.stack([np.bincount(flat, table[:, k], 256) for k in range(SIZE)], axis=1).astype(np.float32)
    by_byte[0] = 0
    return {"bytes": by_byte, "filters": np.einsum("cf,cfk->kf", by_filter, seen), "signs": features.T @ by_sign, "out": out}


def respelled(text: bytes, random: np.random.Generator) -> bytes:
    """The text with its letters swapped by a random permutation, alike in both cases."""
    order = random.permutation(26).astype(np.uint8)
    return text.translate(bytes.maketrans(bytes(range(65, 91)) + bytes(range(97, 123)), bytes(order + 65) + bytes(order + 97)))


def train(texts: list[bytes], labels: np.ndarray, share: float, seed: int = 5) -> Model:
    """Fit a model by Adam on batches with as many texts of either label.

    Half of the texts are respelled each time they are used, so that the filters
    learn structure, such as repetition, rather than the sample's own words.
    ``share`` is that of label 1 among all labelled documents; it weighs the
    losses, so that scores are probabilities there. With one label only, the
    model gives the share everywhere.
    """
    random = np.random.default_rng(seed)
    model = new_model(random)
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, classes)):
        odds = np.clip(share, 1e-6, 1 - 1e-6)
        model["out"] = np.r_[np.zeros(SIGNS), np.log(odds / (1 - odds))].astype(np.float32)
        return model
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for turn in range(1, PASSES + 1):
        own = np.concatenate([random.choice(c, BATCH // 2) for c in classes])
        parts = [respelled(texts[i], random) if random.random() < 0.5 else texts[i] for i in own]
        weights = np.where(labels[own] == 1, 2 * share, 2 * (1 - share))
        rate = RATE * min(1.0, 2 * (1 - turn / (PASSES + 1)))
        for k, g in gradients(model, parts, labels[own], weights).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model[k] -= (rate * (first[k] / (1 - 0.9 ** turn)) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-7)).astype(np.float32)
    return model


def held_out(identifier: str) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col(identifier).cast("string")) % HELD_OUT_PARTS == 0


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
        per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Train on up to ``per_class`` labelled documents of each label and ``SAMPLE_BYTES`` of their text, drawn by a hash of
    their IDs.

    Held-out documents, null labels and null IDs take no part, nor do texts
    longer than ``LONGEST``. A null text counts as empty; each row of a repeated
    ID is a text of its own. Without any labelled document all scores are a half.
    """
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & ~held_out(id_column))
             .select(F.col(id_column).alias("sampled"), F.col(label_column).cast("int").alias("label")))
    share = known.agg(F.avg("label")).first()[0]
    drawn = [known.where(f"label = {k}").orderBy(F.xxhash64("sampled"), "sampled").limit(per_class) for k in (0, 1)]
    sample = docs.sparkSession.createDataFrame([tuple(r) for part in drawn for r in part.collect()], known.schema)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where(F.octet_length("text") <= LONGEST)
    until = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy(F.xxhash64("sampled"), "sampled", "text"))
    rows = (texts.join(F.broadcast(sample), F.col("id") == F.col("sampled")).withColumn("until", until)
            .where(F.col("until") <= SAMPLE_BYTES).select("sampled", "label", "text").collect())
    rows.sort(key=lambda r: (r["sampled"], r["text"]))
    return train([r["text"].encode() for r in rows], np.array([r["label"] for r in rows], np.float32), 0.5 if share is None else share)


def score_all(model: Model, texts: list[bytes | None]) -> np.ndarray:
    """Scores of many texts, a few megabytes at a time. A null text counts as empty."""
    scores, start, size = [np.zeros(0)], 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"") + CHUNK
        if size >= 4 << 20 or i + 1 == len(texts):
            scores.append(score(model, [x or b"" for x in texts[start:i + 1]]))
            start, size = i + 1, 0
    return np.concatenate(scores)


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return id and score of every row. The score sees nothing but the text."""
    rows = docs.select(id_column, text_column)
    return map_rows(rows, lambda columns: [columns[0], score_all(model, columns[1]).tolist()],
                    f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model, least: float, text_column: str = "text") -> DataFrame:
    """Return the rows, with all their columns, whose text scores ``least`` or more.

    A null text is scored as an empty one; repeated rows are kept or dropped alike.
    """
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch):
                yield part.filter(pa.array(score_all(model, as_bytes(part.column(place)).to_pylist()) >= least))

    show_package(docs)
    return docs.mapInArrow(run, docs.schema)
