"""Text quality from compression: two zstandard dictionaries, one calibrated score.

One dictionary is built from texts labelled good, one from texts labelled bad. A text is
compressed with each; the difference of the two sizes, divided by their sum, tells which kind
it resembles. Text that repeats itself is short under both, so the size per byte enters the
calibration too. A logistic curve, fitted on labelled texts that are in neither dictionary,
turns these figures into the probability of the label good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import extended
from curata.llm.words import text_bytes
from curata.session import read_table

#: Labelled texts of each kind used for the dictionaries, and again for the calibration.
SAMPLE_ROWS = 3000
DICTIONARY_BYTES, LEVEL = 112_640, 1
#: Texts are also compressed in blocks of this many bytes, so that a long text can't hide what
#: it is made of behind its own repetitions.
BLOCK = 400
#: Pieces of a labelled text that go into a dictionary, spread over its whole length.
PIECES, PIECE_BYTES = 10, 2000
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the calibration (None: always ``prior``)."""

    good: bytes
    bad: bytes
    centre: np.ndarray | None
    scale: np.ndarray | None
    weights: np.ndarray | None
    prior: float


def _measures(texts: list[np.ndarray], good: bytes, bad: bytes) -> np.ndarray:
    """The compressed-size figures of each text, and their products."""
    coders = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))
    out = np.zeros((len(texts), 4))
    for i, data in enumerate(texts):
        data = data.tobytes()
        n = max(1, len(data))
        sizes = [sum(len(c.compress(data[k : k + BLOCK])) for k in range(0, n, BLOCK)) for c in coders]
        whole = min(len(c.compress(data)) for c in coders)
        out[i] = (sizes[1] - sizes[0]) / sum(sizes), np.log(min(sizes) / n), np.log(whole / n), np.log(n)
    pairs = [(a, b) for a in range(4) for b in range(a, 4)]
    return np.column_stack([out, *(out[:, a] * out[:, b] for a, b in pairs)])


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centre, scale = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - centre) / scale])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) / len(y) + ridge * w)
    return centre, scale, w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, good 0 or 1) marks.

    About ``sample_rows`` texts of each label, chosen by a hash of their id, build its
    dictionary, and as many others set the calibration. Rows with a null id or label are
    ignored; of contradicting labels the better counts. Without both labels every text scores
    the smoothed share of good ones.
    """
    labels = labels.select("doc_id", "good").dropna().groupBy("doc_id").agg(F.max("good").alias("good"))
    counts = {r["good"]: r["count"] for r in labels.groupBy("good").count().collect()}
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.when(F.col("good") == 1, 1e6 * 2 * sample_rows / counts.get(1, 1)).otherwise(1e6 * 2 * sample_rows / counts.get(0, 1))
    sample = F.broadcast(labels.filter(place < share).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").filter("length(text) > 0")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for good, text in zip(batch["good"].to_pylist(), batch["text"].to_pylist(), strict=True):
                data = text.encode()
                step = max(PIECE_BYTES, -(-len(data) // PIECES))
                found += [(good, data[k : k + PIECE_BYTES]) for k in range(0, len(data), step)]
            yield pa.record_batch([pa.array([f[k] for f in found], t) for k, t in ((0, pa.int32()), (1, pa.binary()))], ["good", "piece"])

    known = rows.filter("half = 0").select("good", "text").mapInArrow(pieces, "good int, piece binary").collect()
    by_label = {k: sorted(bytes(r["piece"]) for r in known if r["good"] == k) for k in (0, 1)}
    if not all(by_label.values()):
        return QualityModel(b"", b"", None, None, None, prior)
    good, bad = _dictionary(by_label[1]), _dictionary(by_label[0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _measures([np.frombuffer(t.encode(), np.uint8) for t in batch["text"].to_pylist()], good, bad)
            yield pa.record_batch([batch["good"], pa.array(x.tolist(), pa.list_(pa.float64()))], ["good", "x"])

    seen = sorted(map(tuple, rows.filter("half = 1").select("good", "text").mapInArrow(measure, "good int, x array<double>").collect()))
    y = np.array([r[0] for r in seen], float)
    if len(set(y)) < 2:
        return QualityModel(b"", b"", None, None, None, prior)
    return QualityModel(good, bad, *_logistic(np.array([r[1] for r in seen]), y), prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that its text is good; 0 for a null or empty text.

    The whole text is read, and nothing but the text. All columns are kept; one named
    ``score`` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(at))
            p = np.full(len(texts), model.prior)
            if model.weights is not None and len(texts):
                x = (_measures(texts, model.good, model.bad) - model.centre) / model.scale
                p = 1 / (1 + np.exp(-np.clip(model.weights[0] + x @ model.weights[1:], -30, 30)))
            p[[not len(t) for t in texts]] = 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, extended(docs.schema, "score double"))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels for fitting; those whose crc32(doc_id) is a multiple of 5 are held out."""
    return read_table(spark, root, "labels").filter(~_held_out()).select("doc_id", F.col("quality").alias("good"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, with a model fitted on the training labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, training_labels(spark, root)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more; a column ``score`` stays as it is."""
    good = score(docs.withColumnRenamed("score", "_own_score"), model).filter(F.col("score") >= threshold)
    return good.drop("score").withColumnRenamed("_own_score", "score").select(docs.columns)
