"""A quality classifier for documents: a factorisation machine over hashed words, structure and metadata.

Every feature has a weight and a short vector of factors.  The factors' inner
products are the weights of all pairs of features.  The sum over pairs is half
of the squared sum minus the sum of squares, so scoring is linear in the number
of features.  The model is a small matrix that travels with the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.hashing import word_hashes
from quire.session import ship_package
from quire.sources.tables import read_table

#: Buckets that words are hashed into, and those for metadata values.
WORD_BUCKETS = 512
META_BUCKETS = 64
FACTORS = 8
#: Labelled documents that the model is fitted on, at most; they are chosen by the hash of their ids.
TRAIN_ROWS = 10_000
#: Documents scored together.
BATCH_ROWS = 512
#: Metadata columns that may inform a score.
METADATA = ("n_chars",)

_CLASSES = {
    "small letters": bytes(range(97, 123)), "capitals": bytes(range(65, 91)), "digits": b"0123456789",
    "blanks": b" \t\v\f\r", "line ends": b"\n", "sentence marks": b".,;:?'\"()-", "exclamation marks": b"!",
    "bars": b"|", "brackets": b"<>{}[]\\/=_", "other symbols": b"#$%&*+@^`~", "beyond ASCII": bytes(range(128, 256)),
}
_CLASS_OF = np.full(256, len(_CLASSES), np.intp)
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members)] = _i
#: Steps of a share that are features of their own, so that the model can bend.
_STEPS = np.array([0.001, 0.01, 0.03, 0.1, 0.3])
_SHARES = len(_CLASSES) + 5
STRUCTURE = _SHARES * (1 + len(_STEPS))
FEATURES = STRUCTURE + META_BUCKETS + WORD_BUCKETS


def structure(text: str, words: np.ndarray) -> np.ndarray:
    """Shares that describe a text's form, each also as steps that it reaches."""
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_CLASS_OF, np.bincount(data, minlength=256), len(_CLASSES) + 1)[:-1] / max(1, len(data))
    lines = [x for x in text.split("\n") if x.strip()]
    n = max(1, len(words))
    shares = np.concatenate([kinds, [
        1 - len(np.unique(words)) / n if len(words) else 0.0,
        np.count_nonzero(words[1:] == words[:-1]) / n,
        1 - len(set(lines)) / max(1, len(lines)) if lines else 0.0,
        1 / (1 + len(words)),
        min(1.0, len(data) / n / 30)]])
    return np.concatenate([shares, (shares[:, None] >= _STEPS).ravel()])


def features(text: str | None, metadata: tuple = ()) -> np.ndarray:
    """One row of the model's input; a null text is an empty one, and null metadata says nothing."""
    text = text or ""
    words = word_hashes(text, lower=True)
    row = np.zeros(FEATURES, np.float32)
    row[:STRUCTURE] = structure(text, words)
    for place, value in enumerate(metadata):
        if value is not None:
            # Numbers count by their magnitude.
            said = int(value).bit_length() if isinstance(value, (int, float)) else value
            row[STRUCTURE + zlib.crc32(f"{place}:{said}".encode()) % META_BUCKETS] = 1
    if len(words):
        used = np.sqrt(np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.intp), minlength=WORD_BUCKETS))
        row[STRUCTURE + META_BUCKETS:] = used / np.linalg.norm(used)
    return row


@dataclass
class FactorMachine:
    """Bias, one weight for each feature, and its factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, factors: int = FACTORS, epochs: int = 30, rate: float = 0.02,
        decay: float = 1e-4, seed: int = 1) -> FactorMachine:
    """Fit to labels 0 and 1 by logistic loss, in small batches with Adam.

    The bias starts at the labels' own balance.  Without rows every score is a
    half; with one label all scores lean to it.
    """
    if not len(y):
        return FactorMachine(0.0, np.zeros(x.shape[1], np.float32), np.zeros((x.shape[1], factors), np.float32))
    rng = np.random.default_rng(seed)
    balance = (y.sum() + 1) / (len(y) + 2)
    model = [np.array([np.log(balance / (1 - balance))]), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], factors))]
    first, second, t = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model], 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 128):
            rows = x[order[at:at + 128]].astype(float)
            bias, weights, v = model
            off = (FactorMachine(float(bias[0]), weights, v).score(rows) - y[order[at:at + 128]]) / len(rows)
            slope = [np.array([off.sum()]), off @ rows + decay * weights,
                     (rows * off[:, None]).T @ (rows @ v) - v * (off @ rows ** 2)[:, None] + decay * v]
            t += 1
            for p, g, m, s in zip(model, slope, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                # Shrinking steps let the last epochs settle.
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-8)
    return FactorMachine(float(model[0][0]), model[1].astype(np.float32), model[2].astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = METADATA, rows: int = TRAIN_ROWS) -> FactorMachine:
    """Fit a model on documents whose id has a label in ``labels(doc_id, label)``.

    At most ``rows`` of them are used, those with the smallest hashes of their
    ids.  Rows without a label are left out, and an id with several counts as 1
    when one of them is 1.
    """
    ship_package(docs.sparkSession)
    known = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.filter(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    said = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(*row).tobytes() for row in _texts(batch, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())],
                                             ["doc_id", "label", "x"])

    table = said.mapInArrow(cut, "doc_id long, label int, x binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(x, table["label"].to_numpy())


def _texts(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> Iterator[tuple[str | None, tuple]]:
    """The text and the metadata of each row, one text at a time."""
    about = [batch.column(c).to_pylist() for c in metadata]
    for i, text in enumerate(batch.column("text")):
        yield text.as_py(), tuple(c[i] for c in about)


def score_documents(docs: DataFrame, model: FactorMachine, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """``(doc_id, score)`` for every row, empty and null texts too; equal texts with equal metadata score alike."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                x = np.stack([features(*row) for row in _texts(part, metadata)])
                # Six digits: more would depend on which rows were scored together.
                found = np.round(model.score(x).astype(float), 6)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text", *metadata).mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document as the labels mark it; a quarter of the ids is held out from the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score_documents(docs, train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
