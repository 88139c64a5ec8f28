"""Drop lines that equal an earlier line but for one word, or one character if they are short.

A line of few words, as any line in a script without blanks, is taken as a sequence
of characters, and all that is said of words here holds for its characters. Two lines within one word of each other (changed, added or left out) become equal
when the right word is left out. So every line stands under the hashes of all
its versions without one word, and lines under the same hash are compared. Lines
whose halves occur in no other line cannot have such a partner and emit nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.exact_copies import split_by_key
from demandflow.llm.repeats import RepeatedKeys
from demandflow.llm.tables import scratch, written
from demandflow.llm.words import PIECE_BYTES, VERBATIM, Words, between, mix, pieces, runs, split_words, without_each
from demandflow.session import ship_package

#: Lines with fewer words are compared by characters.
MIN_WORDS = 5
#: Of those, lines with fewer characters count as copies only if they are equal: one character makes another word.
MIN_CHARS = 10


class Lines(NamedTuple):
    """Lines of several texts: ``hashes[first[i]:first[i + 1]]`` are the words of line ``i``, or its characters if it is short."""

    hashes: np.ndarray
    first: np.ndarray
    #: Whether a line is long enough for near copies.
    near: np.ndarray
    #: The text of each line, and its number there.
    owner: np.ndarray
    number: np.ndarray


def _characters(words: Words, chosen: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the characters of the chosen words, with a blank before each that follows another, and how many each word has."""
    begin = words.start[chosen] - follows
    size = words.end[chosen] - begin
    word = np.repeat(np.arange(len(chosen)), size)
    at = np.arange(len(word)) + np.repeat(begin - np.cumsum(size) + size, size)
    leads = (words.data[at] & 0xC0) != 0x80
    at, word = at[leads], word[leads]
    lead = words.data[at]
    code = np.where(at < words.start[chosen][word], 0x20, lead).astype(np.uint64)
    for k, least in enumerate((0xC0, 0xE0, 0xF0), 1):
        more = lead >= least
        code[more] |= words.data[at[more] + k].astype(np.uint64) << np.uint64(8 * k)
    return mix(code + np.uint64(1)), np.bincount(word, minlength=len(chosen))


def _lines(texts: pa.Array) -> Lines:
    words = split_words(texts, VERBATIM)
    breaks = np.flatnonzero(words.data == 10)
    # A line begins with its text or after a line end; positions count words before it.
    at_break = np.searchsorted(words.start, breaks)
    text = np.searchsorted(words.bounds, breaks, side="right") - 1
    owner = np.concatenate([np.arange(len(texts)), text])
    order = np.lexsort((np.concatenate([np.full(len(texts), -1), breaks]), owner))
    owner = owner[order]
    begin = np.concatenate([words.first[:-1], at_break])[order]
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    first = np.append(begin, len(words.hashes))
    size = np.diff(first)
    short = size < MIN_WORDS
    line = np.repeat(np.arange(len(size)), size)
    few = short[line]
    chosen = np.flatnonzero(few)
    characters, n = _characters(words, chosen, chosen > first[line[chosen]])
    # Every word of a short line gives way to its characters.
    units = np.ones(len(line), np.int64)
    units[chosen] = n
    ends = np.append(0, np.cumsum(units))
    hashes = np.empty(ends[-1], np.uint64)
    by_character = np.repeat(few, units)
    hashes[by_character], hashes[~by_character] = characters, words.hashes[~few]
    first = ends[first]
    return Lines(hashes, first, ~short | (np.diff(first) >= MIN_CHARS), owner, number)


def _halves(words: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each long line's beginning and end; the line of each, its length, and whether it is an end.

    Of two lines within one word of each other, one half has no change. Its length is half the
    shorter line's, which may be this line's length or one less.
    """
    size = np.diff(words.first)
    long = np.flatnonzero(words.near)
    even = long[size[long] % 2 == 0]
    part = between(words.hashes)
    line = np.concatenate([long, long, even, even])
    half = np.concatenate([size[long] // 2] * 2 + [size[even] // 2 - 1] * 2)
    is_end = np.repeat([False, True, False, True], [len(long), len(long), len(even), len(even)])
    begin = np.where(is_end, words.first[line + 1] - half, words.first[line])
    keys = mix(part(begin, begin + half) + half.astype(np.uint64) * np.uint64(2) + is_end.astype(np.uint64))
    return keys, line, half, is_end


def _contents(words: Lines) -> np.ndarray:
    return mix(between(words.hashes)(words.first[:-1], words.first[1:])).view(np.int64)


def _line_finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line as hashes: of its content, and of its halves if it is long enough for near copies."""
    for piece in (p for b in batches for p in pieces(b)):
        words = _lines(piece.column("text"))
        owner, number = words.owner, words.number
        keys, line, _, _ = _halves(words)
        ends = np.cumsum(np.bincount(line, minlength=len(owner)))
        halves = pa.ListArray.from_arrays(
            pa.array(np.append(0, ends).astype(np.int32)), pa.array(keys[np.argsort(line, kind="stable")].view(np.int64))
        )
        rows = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("row").take(rows), piece.column("doc_id").take(rows), pa.array(number.astype(np.int32)),
                pa.array(np.diff(words.first).astype(np.int32)), pa.array(_contents(words)), halves,
            ],
            ["row", "doc_id", "line", "size", "content", "halves"],
        )


def _word_finder(repeated: Callable[[], RepeatedKeys]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Emit the words of lines that share a half with a different line.

    A word that differs stands before ``upto`` or from ``since`` on: outside a half that is shared.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            words = _lines(piece.column("text"))
            keys, line, half, is_end = _halves(words)
            size = np.diff(words.first)
            shared = repeated()(keys)
            upto, since = np.zeros(len(size), np.int64), size.astype(np.int64)
            ends, begins = shared & is_end, shared & ~is_end
            np.maximum.at(upto, line[ends], size[line[ends]] - half[ends])
            np.minimum.at(since, line[begins], half[begins])
            content = _contents(words)
            # Equal lines of one piece bring their words once.
            near = np.unique(line[shared])
            near = near[np.unique(content[near], return_index=True)[1]]
            held = [words.hashes[words.first[i] : words.first[i + 1]].tobytes() for i in near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(content[near]), pa.array(upto[near]), pa.array(since[near]), pa.array(held, pa.binary())],
                ["content", "upto", "since", "words"],
            )

    return find


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line under its own hash (place -1) and under those of its versions without one word."""
    for batch in batches:
        at = 0
        sizes = np.cumsum(pc.binary_length(batch.column("words")).to_numpy(zero_copy_only=False))
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + PIECE_BYTES, side="right")))
            part, at = batch.slice(at, to - at), to
            keys, places = [], []
            for held, upto, since in zip(*(part.column(c).to_pylist() for c in ("words", "upto", "since")), strict=True):
                words = np.frombuffer(held, np.uint64)
                place = np.arange(len(words))
                place = place[(place < upto) | (place >= since)]
                keys += [runs(words, len(words)), without_each(words)[place]]
                places.append(np.append(-1, place))
            line = pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32)), part.column("content").take(line)],
                ["version", "place", "content"],
            )


def near_copied_lines(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) with the lines that an earlier line makes needless.

    A line is dropped if an earlier one, by doc_id and then place, has the same
    words, or differs in one word and both have at least five, or differs in one
    character and both have fewer words but at least ten characters. Returns doc_id,
    n_lines, n_dropped and dropped (line numbers from 0). Lines without words
    are never dropped. Null counts as empty, which is one line without words;
    of repeated rows one counts as the earlier. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    occurrence = F.struct("doc_id", "row", "line")
    with scratch(spark):
        lines = written(
            docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(_line_finder, f"row long, doc_id {kind}, line int, size int, content long, halves array<long>"),
            "lines", keep=True,
        )
        equal = written(
            lines.filter("size > 0").groupBy("content")
            .agg(F.min(occurrence).alias("earliest"), F.count(F.lit(1)).alias("n"), F.first("halves").alias("halves")),
            "distinct-lines",
        )
        firsts = _first_near(docs, equal)
        known = written(
            equal.join(firsts, "content", "left").select("content", "n", "earliest", F.least("earliest", "first").alias("first"))
            .filter("n > 1 or first < earliest").select("content", "first"),
            "first-lines", keep=True,
        )
    # Most lines have no earlier like and are counted where they are.
    some, rest = split_by_key(lines.drop("halves"), "content", known)
    dropped = F.when(F.col("first") < occurrence, F.col("line"))
    found = some.join(known, "content", "left").select("row", "doc_id", dropped.alias("dropped"))
    return (
        found.unionByName(rest.select("row", "doc_id", F.lit(None).cast("int").alias("dropped"))).groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_lines"), F.count("dropped").alias("n_dropped"), F.array_sort(F.collect_list("dropped")).alias("dropped"))
        .drop("row")
    )


def _first_near(docs: DataFrame, equal: DataFrame) -> DataFrame:
    """The first occurrence of a line within one word of each line that has such a like (content, first).

    ``equal`` has one row per different line, written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(RepeatedKeys(equal.select(F.explode("halves").alias("key"))))
    near = (
        docs.select("text").mapInArrow(_word_finder(lambda: shared.value), "content long, upto long, since long, words binary")
        .groupBy("content").agg(*[F.first(c).alias(c) for c in ("upto", "since", "words")])
    )
    versions = written(near.mapInArrow(_versions, "version long, place int, content long"), "line-versions")
    shared_versions = written(
        versions.groupBy("version").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("version"), "shared-versions"
    )
    # Most versions belong to one line and stay where they are.
    some, _ = split_by_key(versions, "version", shared_versions)
    met = written(some.join(shared_versions, "version").join(equal.select("content", "earliest"), "content"), "met-lines")
    # Without the same word: one changed. One whole line and one without a word: one left out.
    changed = met.groupBy("version", "place").agg(F.min("earliest").alias("first"))
    whole = changed.filter("place = -1").select("version", F.col("first").alias("first_whole"))
    either = met.groupBy("version").agg(F.min("earliest").alias("first_any"))
    beside = written(changed.join(whole, "version", "left").join(either, "version"), "first-versions").select(
        "version", "place", F.when(F.col("place") == -1, F.col("first_any")).otherwise(F.least("first", "first_whole")).alias("first")
    )
    return met.select("version", "place", "content").join(beside, ["version", "place"]).groupBy("content").agg(F.min("first").alias("first"))
