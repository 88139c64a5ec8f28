"""Tell the language of whole texts with a string kernel.

Two texts are alike as far as they hold the same runs of 2 to 4 bytes; how often
does not count. Ridge regression of one language against the rest uses this
kernel through a few landmark texts (Nystrom's approximation), so scoring a batch
of texts is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.tables import draw
from demandflow.llm.words import pieces, text_bytes
from demandflow.session import ship_package

RUNS = (2, 3, 4)
#: Runs of bytes are hashed to this many features.
FEATURES = 1 << 13
#: Texts of each language to learn from, about; the sample that reaches the driver is bounded by this.
TRAIN_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
UNDETERMINED = "und"

#: A-Z as a-z; every other ASCII character that is not a letter as a blank.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """For each text, 1 at the features of the byte runs it holds."""
    data, bounds = text_bytes(texts)
    found = np.zeros((len(texts), FEATURES), np.uint8)
    codes = _FOLD[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, np.diff(bounds))
    last = np.repeat(bounds[1:], np.diff(bounds))
    run = codes
    for n in range(2, max(RUNS) + 1):
        if len(codes) < n:
            break
        run = run[:-1] * np.uint32(256) + codes[n - 1 :]
        if n in RUNS:
            inside = np.arange(len(run)) + n <= last[: len(run)]
            feature = ((run + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 13)
            found.reshape(-1)[(row[: len(run)] + feature)[inside]] = 1
    return found


def kernel(x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared features over the geometric mean of both counts: 1 for equal sets, 0 for disjoint ones."""
    x, y = x.astype(np.float32), landmarks.astype(np.float32)
    norm = np.sqrt(np.maximum(x.sum(1), 1))[:, None] * np.sqrt(np.maximum(y.sum(1), 1))[None, :]
    return (x @ y.T) / norm


def fit(found: np.ndarray, languages: list[str]) -> LanguageModel | None:
    """Kernel ridge regression of each language against the rest; None without rows."""
    names = sorted(set(languages))
    if not names:
        return None
    labels = np.array(languages)
    chosen = np.concatenate([np.flatnonzero(labels == name)[:LANDMARKS_PER_LANGUAGE] for name in names])
    landmarks = found[chosen]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    large = values > 1e-6 * values.max()
    whiten = vectors[:, large] / np.sqrt(values[large])
    features = kernel(found, landmarks) @ whiten
    target = np.where(labels[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # Every language counts alike, however many texts it has.
    share = np.array([1 / (labels == name).sum() for name in labels])[:, None]
    gram = features.T @ (features * share) + RIDGE * np.eye(features.shape[1])
    return LanguageModel(names, np.packbits(landmarks, axis=1), whiten @ np.linalg.solve(gram, features.T @ (target * share)))


def _training_rows(labelled: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Features of a bounded sample of rows (doc_id, text, lang), drawn by id within each language."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return np.zeros((0, FEATURES), np.uint8), []
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, TRAIN_PER_LANGUAGE / n)])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            bits = np.packbits(presence(piece.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", "lang", "bits"])

    rows = (
        labelled.filter(draw(F.col("doc_id")) < share[F.col("lang")]).select(F.col("doc_id").cast("string"), "text", "lang")
        .mapInArrow(featurise, "doc_id string, lang string, bits binary").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"] or "", r["bits"]))
    bits = np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(len(rows), FEATURES // 8)
    return np.unpackbits(bits, axis=1), [r["lang"] for r in rows]


def identify_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document (doc_id, text, lang): doc_id, held_out, lang_pred, score from 0 to 1.

    The model learns from rows with a lang and a text that are not held out; a
    prediction sees the text alone. A null text, one without a letter, or any
    text when there is nothing to learn from, is ``und`` with score 0. Repeated
    rows get equal results; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    model = fit(*_training_rows(docs.filter(~held_out & lettered & F.col("lang").isNotNull())))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(model.landmarks, axis=1) if model else None
        for piece in (p for b in batches for p in pieces(b)):
            names, score = np.full(piece.num_rows, UNDETERMINED, object), np.zeros(piece.num_rows)
            if model:
                votes = kernel(presence(piece.column("text")), landmarks) @ model.weights
                odds = np.exp(4 * (votes - votes.max(1, keepdims=True)))
                known = piece.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                names[known] = np.array(model.languages, object)[votes.argmax(1)][known]
                score[known] = (1 / odds.sum(1))[known]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("held_out"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out.alias("held_out"), lettered.alias("lettered")).mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    )
