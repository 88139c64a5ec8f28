"""Find training documents that hold test items, also edited ones.

Every run of five words of an item is a seed, so that an edited copy is met at any
run that the edits left whole. A document with a seed is aligned with the item
around that place (Smith and Waterman's local alignment), which tolerates changed,
added and missing words. Items are few, so they go to the
documents, in blocks of bounded size; no document moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.exact_copies import without_ids
from demandflow.llm.tables import written
from demandflow.llm.words import LETTERS, pieces, split_words, windows
from demandflow.session import ship_package

GRAM = 5
#: Alignment score, as a share of a perfect copy's, from which a document holds an item.
SHARE = 0.5
#: A copied part of so many words counts too, however long the item.
PART_WORDS = 25
#: Words of test items that are sent to the executors at once.
BLOCK_WORDS = 1 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Cells of alignment tables that are worked on at once.
_CELLS = 1 << 21


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and the passage word where it ends.

    Both hold word hashes, one row per pair, padded with values that match nothing.
    """
    n, width = passages.shape
    slope = -GAP * np.arange(1, width + 1, dtype=np.int32)
    above = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for word in items.T:
        step = np.where(passages == word[:, None], MATCH, MISMATCH)
        cell = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        # A gap in the item may follow any cell to the left, at a cost for each word.
        above[:, 1:] = np.maximum.accumulate(cell + slope, axis=1) - slope
        top = above[:, 1:].max(1)
        end = np.where(top > best, above[:, 1:].argmax(1), end)
        best = np.maximum(best, top)
    return best, end


class _Items:
    """Word hashes of a block of test items, and all their word runs in order of their hashes."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        self.ids = ids
        words = split_words(pa.array(texts, pa.string()), LETTERS)
        self.hashes, self.first = words.hashes, words.first
        grams, at = windows(words, GRAM)
        order = np.argsort(grams, kind="stable")
        self.grams, at = grams[order], at[order]
        self.owner = np.searchsorted(words.first, at, side="right") - 1
        self.place = at - words.first[self.owner]


def _candidates(items: _Items, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Pairs of text and item with a common seed, one for each stretch of text: text, item, first and last word."""
    words = split_words(texts, LETTERS)
    grams, at = windows(words, GRAM)
    low = np.searchsorted(items.grams, grams, side="left")
    high = np.searchsorted(items.grams, grams, side="right")
    n = high - low
    hit = np.flatnonzero(n)
    source = np.repeat(hit, n[hit])
    seed = np.repeat(low[hit] - np.cumsum(n[hit]) + n[hit], n[hit]) + np.arange(len(source))
    doc = np.searchsorted(words.first, at[source], side="right") - 1
    item, start = items.owner[seed], at[source] - items.place[seed]
    size = items.first[item + 1] - items.first[item]
    order = np.lexsort((start, item, doc))
    doc, item, start, size = doc[order], item[order], start[order], size[order]
    # Starts near each other come from one copy with words added or left out.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > size[1:] // 4 + 2)
    groups = np.flatnonzero(new)
    last = np.append(groups[1:], len(doc)) - 1 if len(groups) else groups
    slack = size[groups] // 4 + 2
    doc, item = doc[groups], item[groups]
    begin = np.maximum(start[groups] - slack, words.first[doc])
    end = np.minimum(start[last] + size[groups] + slack, words.first[doc + 1])
    return words.hashes, words.first, doc, item, begin, end


def _padded(values: np.ndarray, begin: np.ndarray, end: np.ndarray, fill: int) -> np.ndarray:
    width = int((end - begin).max())
    at = begin[:, None] + np.arange(width)
    return np.where(at < end[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(fill))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of document (doc_id, text) and test item (item_id, text) that it holds.

    Returns doc_id, item_id, score (share of a perfect copy's alignment score)
    and end_word (where the best copy ends), one row for each pair. Clean
    documents have no row. Null texts are empty. A copy is found if it holds five
    words in a row of the item unchanged; an item of fewer words cannot be told
    from chance and matches nothing.
    """
    ship_package(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id string, score double, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_finder(items), schema))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select("doc_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType).alias("item_id"), "best.*")


def _blocks(benchmark: DataFrame) -> Iterator[_Items]:
    """The test items in blocks of at most BLOCK_WORDS words, or one longer item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null").toLocalIterator():
        n = len(row["text"].split())
        if ids and size + n > BLOCK_WORDS:
            yield _Items(ids, texts)
            ids, texts, size = [], [], 0
        ids, texts, size = [*ids, row["item_id"]], [*texts, row["text"]], size + n
    if ids:
        yield _Items(ids, texts)


def _finder(items: _Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            hashes, first, doc, item, begin, end = _candidates(items, piece.column("text"))
            if not len(doc):
                continue
            order = np.argsort(end - begin, kind="stable")
            doc, item, begin, end = doc[order], item[order], begin[order], end[order]
            block = max(1, _CELLS // int((end - begin).max()))
            best, stop = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
            for i in range(0, len(doc), block):
                part = slice(i, i + block)
                rows = item[part]
                best[part], at = align(_padded(items.hashes, items.first[rows], items.first[rows + 1], 0), _padded(hashes, begin[part], end[part], 1))
                stop[part] = begin[part] + at - first[doc[part]]
            size = items.first[item + 1] - items.first[item]
            keep = best >= np.minimum(SHARE * MATCH * size, MATCH * PART_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").take(pa.array(doc[keep])), pa.array([items.ids[i] for i in item[keep]], pa.string()),
                    pa.array(best[keep] / (MATCH * size[keep])), pa.array(stop[keep]),
                ],
                ["doc_id", "item_id", "score", "end_word"],
            )

    return find


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, in their own columns, that hold no test item; those without an id stay."""
    leaked = written(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaked")
    return without_ids(docs, leaked)
