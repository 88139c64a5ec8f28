"""Score text quality with an additive model that can be read as tables.

Every text is reduced to a few numbers. The model adds one looked-up value per
number and one per chosen pair of numbers. The tables are learned by boosting
very small trees, one feature after the other, in many short rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.tables import draw, row_count, written
from demandflow.llm.words import VERBATIM, pieces, split_words, text_bytes
from demandflow.session import ship_package

FEATURES = ("words", "word_length", "upper", "digits", "marks", "stops", "lines", "distinct", "repeats")
#: Labelled rows to learn from, about; only their features reach the driver.
TRAIN_ROWS = 20_000
BINS = 24
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.1
ACCEPT = 0.7

_CLASSES = {
    "upper": np.isin(np.arange(256), np.arange(65, 91)),
    "digits": np.isin(np.arange(256), np.arange(48, 58)),
    "marks": np.isin(np.arange(256), np.frombuffer(b"#$%&*|!<>{}[]=+~^_@\\/", np.uint8)),
    "stops": np.isin(np.arange(256), np.frombuffer(b".,;:?", np.uint8)),
    "lines": np.arange(256) == 10,
}


class QualityModel(NamedTuple):
    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]


def measure(texts: pa.Array) -> np.ndarray:
    """The FEATURES of every text, as shares where lengths matter; an empty text has zeros."""
    words = split_words(texts, VERBATIM)
    data, bounds = text_bytes(texts)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[edges[1:]] - sums[edges[:-1]]).astype(np.float64)

    n_words, n_bytes = np.diff(words.first), np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), n_words)
    keyed = np.sort(words.hashes >> np.uint64(20) | (owner.astype(np.uint64) << np.uint64(44)))
    new = np.concatenate([[True], keyed[1:] != keyed[:-1]]) if len(keyed) else np.zeros(0, bool)
    again = np.zeros(len(owner), bool)
    for back in (1, 2, 3):
        again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
    some = np.maximum(n_words, 1)
    columns = {
        "words": np.log1p(n_words),
        "word_length": per_text(words.end - words.start, words.first) / some,
        "distinct": per_text(new, words.first) / some,
        "repeats": per_text(again, words.first) / some,
    } | {name: per_text(flags[data], bounds) / np.maximum(n_bytes, 1) for name, flags in _CLASSES.items()}
    return np.stack([columns[name] for name in FEATURES], axis=1)


def _steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over ordered bins that halves them up to ``depth`` times: Newton steps by bin."""
    value = np.full(len(g), g.sum() / (h.sum() + 1))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            value = np.concatenate([_steps(g[:cut], h[:cut], depth - 1), _steps(g[cut:], h[cut:], depth - 1)])
    return value


def _corners(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a grid into four corners: Newton steps by cell, and the gain."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h)]
    i, j = np.meshgrid(np.arange(1, g.shape[0]), np.arange(1, g.shape[1]), indexing="ij")
    boxes = []
    for s in sums:
        a, up, left, all_ = s[i, j], s[i, -1], s[-1, j], s[-1, -1]
        boxes.append((a, up - a, left - a, all_ - up - left + a))
    gain = sum(x**2 / (y + 1) for x, y in zip(*boxes, strict=True))
    best = np.unravel_index(gain.argmax(), gain.shape)
    v = [x[best] / (y[best] + 1) for x, y in zip(*boxes, strict=True)]
    value = np.empty(g.shape)
    r, c = best[0] + 1, best[1] + 1
    value[:r, :c], value[:r, c:], value[r:, :c], value[r:, c:] = v
    return value, float(gain[best])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Boost the tables on rows ``x`` with labels ``y``; without rows every score is 0.5."""
    n, d = x.shape
    if not n:
        return QualityModel(0.0, [np.zeros(0)] * d, [np.zeros(1)] * d, {})
    mean = np.clip(y.mean(), 1 / (n + 2), 1 - 1 / (n + 2))
    base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(d)]
    bins = [np.searchsorted(cuts[k], x[:, k], side="right") for k in range(d)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(n, base)
    for _ in range(ROUNDS):
        for k in range(d):
            p = _sigmoid(total)
            step = RATE * _steps(*(np.bincount(bins[k], w, len(tables[k])) for w in (y - p, p * (1 - p))))
            tables[k] += step
            total += step[bins[k]]

    def corners(a: int, b: int) -> tuple[np.ndarray, float]:
        p, shape = _sigmoid(total), (len(tables[a]), len(tables[b]))
        cell = bins[a] * shape[1] + bins[b]
        return _corners(*(np.bincount(cell, w, shape[0] * shape[1]).reshape(shape) for w in (y - p, p * (1 - p))))

    able = [(a, b) for a, b in combinations(range(d), 2) if len(cuts[a]) and len(cuts[b])]
    chosen = sorted(able, key=lambda ab: -corners(*ab)[1])[:PAIRS]
    pairs = {(a, b): np.zeros((len(tables[a]), len(tables[b]))) for a, b in chosen}
    for _ in range(PAIR_ROUNDS):
        for a, b in chosen:
            step = RATE * corners(a, b)[0]
            pairs[a, b] += step
            total += step[bins[a], bins[b]]
    return QualityModel(base, cuts, tables, pairs)


def score(model: QualityModel, x: np.ndarray) -> np.ndarray:
    """Probability of good quality: looked-up values added up."""
    bins = [np.searchsorted(cuts, x[:, k], side="right") for k, cuts in enumerate(model.cuts)]
    total = model.base + sum(table[b] for table, b in zip(model.tables, bins, strict=True))
    return _sigmoid(total + sum(table[bins[a], bins[b]] for (a, b), table in model.pairs.items()))


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            x = measure(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, x.T)], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def learn(measured: DataFrame, labels: DataFrame, held_out: Column) -> QualityModel:
    """Fit on the labelled rows that are not held out; of several labels of a document the mean counts."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    rows = written(measured.filter(~held_out).join(known, "doc_id"), "quality-training")
    share = TRAIN_ROWS / max(1, row_count(rows))
    sample = rows.filter(draw(F.col("doc_id")) < share).orderBy("doc_id", *FEATURES).toPandas()
    return fit(sample[list(FEATURES)].to_numpy(np.float64), sample["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per document (doc_id, text): doc_id, held_out, score from 0 to 1, and predicted (1 from a score of 0.7).

    ``labels`` has doc_id and quality (0 or 1); ``held_out`` is a condition on
    doc_id for rows whose labels are not used. Scores depend on the text alone.
    Null counts as empty, and an empty text is scored like any other. Without
    labels every score is 0.5.
    """
    ship_package(docs.sparkSession)
    measured = written(_measured(docs), "quality-features")
    model = learn(measured, labels, held_out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES], axis=1)
            s = score(model, x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(s), pa.array((s >= ACCEPT).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return measured.withColumn("held_out", held_out).mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, in their own columns, that the model accepts.

    It learns from every labelled document. Features are measured twice, for
    learning and for the decision, so that no text has to be shuffled.
    """
    ship_package(docs.sparkSession)
    model = learn(written(_measured(docs), "quality-features"), labels, F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            yield piece.filter(pa.array(score(model, measure(piece.column("text"))) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)
