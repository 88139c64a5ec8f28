"""Remove passages that occur again elsewhere, wherever their wording repeats.

Every run of 35 words has a seed: the smallest hash of its shorter runs. Equal
runs have equal seeds, so only runs whose seed repeats can repeat themselves, and
only those are compared. The recurring passages found this way become
Aho-Corasick automata over words, one for each group of documents that a task
works on, and the documents stream through them to mark every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.repeats import RepeatedKeys
from demandflow.llm.tables import written
from demandflow.llm.words import VERBATIM, Words, inside, pieces, runs, split_words
from demandflow.session import ship_package

WINDOW = 35
SEED = 8


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short runs' hashes, the seed of every window, and which windows lie inside one text."""
    short = runs(words.hashes, SEED)
    fits = inside(words.first, window)
    if not len(fits):
        return short[:0], short[:0], fits
    return short, _sliding(np.minimum, short, window - SEED + 1), fits


def _seed_finder(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Emit every place of every seed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            short, seeds, fits = _seeds(split_words(piece.column("text"), VERBATIM), window)
            if len(fits):
                # A short run is a seed if it is the smallest of some window around it.
                edge = np.zeros(window - SEED, np.uint64)
                around = _sliding(np.maximum, np.concatenate([edge, np.where(fits, seeds, np.uint64(0)), edge]), window - SEED + 1)
                yield pa.RecordBatch.from_arrays([pa.array(short[short == around].view(np.int64))], ["key"])

    return find


def _window_finder(repeated: Callable[[], RepeatedKeys], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Emit the hash and place of every window whose seed may repeat."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            words = split_words(piece.column("text"), VERBATIM)
            _, seeds, fits = _seeds(words, window)
            at = np.flatnonzero(fits & repeated()(seeds))
            text = np.searchsorted(words.first, at, side="right") - 1
            doc = piece.column("doc").take(pa.array(text))
            place = (at - words.first[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(runs(words.hashes, window)[at].view(np.int64) if len(at) else at), doc, pa.array(place)], ["window", "doc", "place"])

    return find


def _as_text(hashes: np.ndarray) -> str:
    """One character for each word, the same for equal words; surrogates are left out."""
    _, code = np.unique(hashes, return_inverse=True)
    code = code.astype(np.uint32) + 1
    return (code + np.where(code >= 0xD800, 0x800, 0).astype(np.uint32)).tobytes().decode("utf-32-le")


def _covered(words: Words, recurring: np.ndarray, window: int) -> np.ndarray:
    """Words under a recurring passage. ``recurring`` flags the windows that do recur.

    The passages of these texts form one automaton; every text with a passage streams through it.
    """
    n = len(words.hashes)
    change = np.zeros(n + 1, np.int32)
    begins = np.flatnonzero(recurring)
    if not len(begins):
        return np.zeros(n, bool)
    text = np.searchsorted(words.first, begins, side="right") - 1
    new = np.ones(len(begins), bool)
    new[1:] = (begins[1:] != begins[:-1] + 1) | (text[1:] != text[:-1])
    starts, ends = begins[new], begins[np.append(np.flatnonzero(new)[1:], len(begins)) - 1] + window
    holders = np.unique(text)
    offset = dict(zip(holders.tolist(), np.cumsum([0, *(words.first[holders + 1] - words.first[holders])])[:-1].tolist(), strict=True))
    coded = _as_text(np.concatenate([words.hashes[words.first[t] : words.first[t + 1]] for t in holders]))
    automaton = ahocorasick.Automaton()
    for t, a, b in zip(text[new].tolist(), starts.tolist(), ends.tolist(), strict=True):
        shift = offset[t] - int(words.first[t])
        automaton.add_word(coded[a + shift : b + shift], b - a)
    automaton.make_automaton()
    for t in holders.tolist():
        begin, size = int(words.first[t]), int(words.first[t + 1] - words.first[t])
        for last, length in automaton.iter(coded[offset[t] : offset[t] + size]):
            change[begin + last + 1 - length] += 1
            change[begin + last + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def _joined(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, each followed by one blank, and where each text's begin."""
    start, size = words.start[kept], (words.end - words.start)[kept] + 1
    stop = np.concatenate([[0], np.cumsum(size)])
    take = np.arange(stop[-1]) + np.repeat(start - stop[:-1], size)
    padded = np.append(words.data, np.uint8(32))
    out = padded[take]
    out[stop[1:] - 1] = 32
    before = np.concatenate([[0], np.cumsum(kept)])
    return out, stop[before[words.first]]


def _remover(repeated: Callable[[], RepeatedKeys], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            words = split_words(piece.column("text"), VERBATIM)
            _, seeds, fits = _seeds(words, window)
            recurring = fits & repeated()(seeds)
            once = piece.column("once")
            lengths = np.diff(np.asarray(once.offsets)) if len(once) else np.zeros(0, int)
            recurring[np.repeat(words.first[:-1], lengths) + once.flatten().to_numpy()] = False
            kept = ~_covered(words, recurring, window)
            data, first = _joined(words, kept)
            n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
            texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(words.first) - n_kept),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "text"],
            )

    return remove


def remove_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document (doc_id, text) without the passages that occur elsewhere too.

    A word goes if it lies in ``window`` consecutive words that also start at
    another place, in this document or another. All places are judged on the
    input, so the first occurrence goes as well. Returns doc_id, n_words,
    n_removed, kept_sha256 and text (kept words joined by one blank). Null counts
    as empty; a text shorter than the window stays whole; repeated rows are
    copies of each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Equal for rows repeated in full only, whose windows all repeat.
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    seeds = written(named.select("text").mapInArrow(_seed_finder(window), "key long"), "seeds")
    shared = spark.sparkContext.broadcast(RepeatedKeys(seeds))
    repeated = lambda: shared.value
    once = (
        named.select("doc", "text").mapInArrow(_window_finder(repeated, window), "window long, doc long, place int")
        .groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.min("place").alias("place"))
        .filter("n = 1").groupBy("doc").agg(F.collect_list("place").alias("once"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        named.join(written(once, "single-windows"), "doc", "left")
        .select("doc_id", "text", F.coalesce("once", F.array().cast("array<int>")).alias("once"))
        .mapInArrow(_remover(repeated, window), f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, text string")
    )
