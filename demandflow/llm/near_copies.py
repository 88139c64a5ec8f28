"""Link documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

MinHash bands bring likely pairs together; their full sets then decide. Texts
with equal sets count as one, so copies never form pairs. A band value that very
many texts share is split into blocks, and every pair of blocks is one small
matrix product: no link is lost and no list of pairs is made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.components import components
from demandflow.llm.exact_copies import mark_repeated, repeat_filter, split_by_key, without_ids
from demandflow.llm.tables import groups_of, scratch, written
from demandflow.llm.words import VERBATIM, mix, pieces, split_words, windows
from demandflow.session import ship_package

RUN = 5
SIMILARITY = 0.8
#: Share of the pairs right at the threshold that the bands must bring together.
RECALL = 0.9995
MAX_HASHES = 128
#: Texts of a band value that are compared at once.
BLOCK = 1000
_COLUMNS = 4096


def bands_for(similarity: float, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Number of bands and rows a band: the longest, so most selective, bands that reach the recall."""
    fits = [(1, 1)]
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= max_hashes:
            fits.append((bands, rows))
    return fits[-1]


def run_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of every text, sorted, and where each text's begin.

    A text with fewer than five words has one run of all of them; one without words has none.
    """
    words = split_words(texts, VERBATIM)
    runs, at = windows(words, RUN)
    owner = np.searchsorted(words.first, at, side="right") - 1
    n_words = np.diff(words.first)
    for n in range(1, RUN):
        short = np.flatnonzero(n_words == n)
        if len(short):
            whole, start = windows(words, n)
            runs = np.concatenate([runs, whole[np.searchsorted(start, words.first[short])]])
            owner = np.concatenate([owner, short])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signer(bands: int, rows: int):
    # Each odd factor puts the same well-mixed hashes in another order.
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            runs, first = run_sets(piece.column("text"))
            some = np.flatnonzero(np.diff(first))
            begin = first[some]
            keys = np.zeros((bands, len(some)), np.uint64)
            for i, factor in enumerate(factors if len(some) else []):
                keys[i // rows] = mix(keys[i // rows] + np.minimum.reduceat(runs * factor, begin) + np.uint64(i // rows + 1))
            total = np.add.reduceat(runs, begin) if len(some) else runs
            other = np.bitwise_xor.reduceat(mix(runs), begin) if len(some) else runs
            content = np.stack([total, other, np.diff(first)[some].astype(np.uint64)], axis=1)
            small = (runs >> np.uint64(32)).astype(np.uint32)
            # Texts without words come last, with nulls.
            order = pa.array(np.concatenate([some, np.setdiff1d(np.arange(piece.num_rows), some)]))
            rest = piece.num_rows - len(some)
            each = np.arange(len(some) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id").take(order), piece.column("doc_id").take(order),
                    pa.array([c.tobytes() for c in content] + [None] * rest, pa.binary()),
                    pa.concat_arrays([pa.ListArray.from_arrays(pa.array(each), pa.array(keys.T.reshape(-1).view(np.int64))), pa.nulls(rest, pa.list_(pa.int64()))]),
                    pa.array([small[first[i] : first[i + 1]].tobytes() for i in some] + [None] * rest, pa.binary()),
                ],
                ["id", "doc_id", "content", "bands", "runs"],
            )

    return sign


def _linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are similar enough to each other."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=False)))
    else:
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, often = np.repeat(np.arange(len(sets)), size), count > 1
        column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(often.sum()), _COLUMNS):
            part = (column >= low) & (column < low + _COLUMNS)
            held = np.zeros((len(sets), _COLUMNS), np.float32)
            held[owner[part], column[part] - low] = 1
            shared += held @ held.T
    linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _comparer(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups_of(batches, "cell"):
            cell = cell.sort_by("text_row")
            row, side, weight = (cell.column(c).to_numpy() for c in ("text_row", "side", "weight"))
            linked = _linked([np.frombuffer(b, np.uint32) for b in cell.column("runs").to_pylist()], similarity)
            if side.min() != side.max():
                linked &= side[:, None] != side[None, :]
            if not linked.any():
                continue
            # A pair meets in every band it shares; it counts in the first.
            keys = cell.column("bands").combine_chunks().flatten().to_numpy().reshape(len(row), -1)
            band = cell.column("band")[0].as_py()
            earlier = np.zeros(linked.shape, bool)
            for k in range(band):
                earlier |= keys[:, k][:, None] == keys[:, k][None, :]
            links = ((linked & ~earlier) * weight[None, :]).sum(1)
            root, before = np.arange(len(row)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root[None, :], len(row)).min(1))
            some = linked.any(1)
            yield pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(links[some]), pa.array(row[root[some]])], ["text_row", "links", "root"])

    return compare


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """One row per document (doc_id, text): doc_id, class_id, class_size and n_links.

    n_links counts the other documents of at least this similarity, copies
    included. Documents joined by links, directly or through others, are one
    class, named by its smallest doc_id. Texts without words have no
    links and stand alone. Repeated rows are copies of each other. Other columns
    are ignored; an empty table gives none.
    """
    ship_package(docs.sparkSession)
    with scratch(docs.sparkSession):
        members, classes = _classes(docs, similarity, block)
    columns = ["doc_id", "class_id", "class_size", "n_links"]
    alone = {"class_id": F.col("doc_id"), "class_size": F.lit(1).cast("long"), "n_links": F.lit(0).cast("long")}
    joined = members.filter("root is not null").join(classes, "root").select(*columns)
    return members.filter("root is null").select("doc_id").withColumns(alone).unionByName(joined)


def _distinct(worded: DataFrame) -> DataFrame:
    """One row (text_row, weight, content, bands) for each set of runs; only those that several texts may have are shuffled."""
    keys = worded.select(F.xxhash64("content").alias("key"))
    marked = mark_repeated(worded.select("id", "content", "bands", F.xxhash64("content").alias("key")), *repeat_filter(keys))
    once = marked.filter("not repeated").select(F.col("id").alias("text_row"), F.lit(1).cast("long").alias("weight"), "content", "bands")
    # Equal sets have equal bands, so any row's will do.
    first = F.min("id").alias("text_row"), F.count(F.lit(1)).alias("weight"), F.first("bands").alias("bands")
    return once.unionByName(marked.filter("repeated").groupBy("content").agg(*first))


def _placed(worded: DataFrame, texts: DataFrame, linked: DataFrame) -> DataFrame:
    """All documents (doc_id, root, n_links); root is null for those that have neither copies nor links."""
    some, rest = split_by_key(texts.select("text_row", "weight", "content"), "text_row", linked.select("text_row"))
    known = some.join(linked, "text_row", "left").unionByName(rest.filter("weight > 1"), allowMissingColumns=True)
    known = written(
        known.filter("weight > 1 or links is not null")
        .select("content", F.coalesce("root", "text_row").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")),
        "text-classes",
    )
    some, rest = split_by_key(worded.select("doc_id", "content"), "content", known.select("content"))
    return some.join(known, "content", "left").select("doc_id", "root", "n_links").unionByName(rest.select("doc_id"), allowMissingColumns=True)


def _classes(docs: DataFrame, similarity: float, block: int) -> tuple[DataFrame, DataFrame]:
    """All documents with the root of their class and their links, and the classes by root."""
    bands, rows = bands_for(similarity)
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = written(
        docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", "text")
        .mapInArrow(_signer(bands, rows), f"id long, doc_id {kind}, content binary, bands array<long>, runs binary"),
        "run-sets",
    )
    worded = signed.filter("content is not null")
    texts = written(_distinct(worded), "distinct-texts")

    placed = texts.select("text_row", "weight", F.posexplode("bands").alias("band", "value")).select(
        "text_row", "weight", "band", F.xxhash64("band", "value").alias("bucket")
    )
    buckets = (
        placed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("texts"), F.expr("bit_xor(xxhash64(text_row))").alias("members"), F.min("band").alias("band"))
        .filter("texts > 1")
        # Bands that bring the same texts together need one comparison, in the first of them.
        .groupBy("members", "texts").agg(F.min_by("bucket", "band").alias("bucket"))
        .select("bucket", F.ceil(F.col("texts") / block).cast("int").alias("blocks"))
    )
    buckets = written(buckets, "band-buckets")
    # Most texts meet no other, so their bands stay where they are.
    meeting, _ = split_by_key(placed, "bucket", buckets.select("bucket"))
    mine = F.pmod(F.xxhash64("text_row"), F.col("blocks")).cast("int")
    cells = (
        meeting.join(buckets, "bucket")
        .select("text_row", "weight", "band", "bucket", mine.alias("side"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("text_row", "weight", "band", "side", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("cell"))
    )
    cells = written(cells, "band-cells")
    sets, _ = split_by_key(worded.select(F.col("id").alias("text_row"), "bands", "runs"), "text_row", cells.select("text_row"))
    found = written(
        cells.join(sets, "text_row")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_comparer(similarity), "text_row long, links long, root long"),
        "links",
    )
    roots = components(found.filter("text_row > root").select(F.col("text_row").alias("high"), F.col("root").alias("low")).distinct())
    links = found.groupBy("text_row").agg(F.sum("links").alias("links"))
    linked = written(links.join(roots.withColumnRenamed("node", "text_row"), "text_row", "left"), "linked-texts")
    # Texts without words have no links.
    wordless = signed.filter("content is null").select("doc_id")
    members = written(_placed(worded, texts, linked).unionByName(wordless, allowMissingColumns=True), "class-members", keep=True)
    classes = members.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return members, written(classes, "classes", keep=True)


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, in their own columns, without those of a class that its smallest doc_id stands for.

    Rows with equal doc_id are one document; those without one stay.
    """
    dropped = written(near_copies(docs, similarity).filter("doc_id <> class_id").select("doc_id").distinct(), "near-copies")
    return without_ids(docs, dropped)
