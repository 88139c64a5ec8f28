"""Compress vectors to a few bytes by product codes, in exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in that part's codebook. The codebooks are means of the parts assigned to
them, found in a few rounds over all vectors.

Vectors are sorted along a Hilbert curve and stored in small blocks, each with the box
that encloses it and its sum. An entry that is farther than another one from every point
of a block's box is nearest to none of its vectors. What remains is the block's short list,
and only its distances are computed. A block with one entry left is assigned as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from demandflow.llm.tables import written
from demandflow.session import ship_package

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component becomes the integer below this many times its value.
SCALE = 1024
#: Vectors in a block.
BLOCK = 64
#: Vectors with the smallest ids that give the directions of the sort; they decide speed, not results.
DIRECTION_ROWS = 4096
DIRECTIONS, _BITS = 8, 7
#: Scaled components below this size keep every squared distance within 64 bits.
_LARGEST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of grid cells, one row of coordinates below 2**bits each (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(upper, lower, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of finite numbers as rows of scaled integers."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    scaled = np.floor(values * SCALE)
    if len(scaled) and np.abs(scaled).max() >= _LARGEST:
        raise ValueError(f"vector components must stay below {_LARGEST // SCALE} in size")
    return scaled.astype(np.int64)


def _keyed(centre: np.ndarray, directions: np.ndarray, low: np.ndarray, step: np.ndarray):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = (_integers(batch.column("vector"), len(centre)) - centre) @ directions
            cells = np.clip((along - low) / step, 0, (1 << _BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, _BITS))], [*batch.schema.names, "place"])

    return keyed


def _blocker(width: int, size: int):
    """Pack rows, sorted by their place, into blocks: ids, labels, values, and the lowest, highest and summed components."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _integers(batch.column("vector"), width)
            cuts = np.arange(0, len(values), size)
            if not len(cuts):
                continue
            packed = [values[i : i + size] for i in cuts]
            narrow = [p.astype(np.int16 if np.abs(p).max() < 1 << 15 else np.int32) for p in packed]
            offsets = pa.array([*cuts, len(values)], pa.int32())
            bounds = (f.reduceat(values, cuts, axis=0) for f in (np.minimum, np.maximum, np.add))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(offsets, batch.column("id")), pa.ListArray.from_arrays(offsets, batch.column("label")),
                    pa.array([p.tobytes() for p in narrow], pa.binary()), *(pa.array([r.tobytes() for r in b], pa.binary()) for b in bounds),
                ],
                ["ids", "labels", "vectors", "low", "high", "total"],
            )

    return block


def short_lists(codebook: np.ndarray, low: np.ndarray, high: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Which entries may be nearest to a point of each box, for boxes by entries.

    The entry nearest to the block's centre is compared with every other one at the corner of the box
    that favours the other most. Entries at equal distance there stay, so ties are settled later.
    """
    centre = np.rint(centre)
    size = (codebook * codebook).sum(1)
    best = (size - 2 * centre @ codebook.T).argmin(1)
    ahead = codebook[None, :, :] - codebook[best][:, None, :]
    corner = np.where(ahead > 0, high[:, None, :], low[:, None, :])
    return size[None, :] - size[best][:, None] - 2 * (corner * ahead).sum(2) <= 0


def _assigned(codebooks: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """For every part and block: block, part, the part's codebook, the block's short list of entries and its number of vectors."""
    parts, _, width = codebooks.shape
    low, high, total = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64).reshape(-1, parts, width) for c in ("low", "high", "total"))
    count = pc.list_value_length(batch.column("ids")).to_numpy()
    # Sums of products stay exact in double precision below 2**53, and in 64-bit integers beyond.
    largest = max(np.abs(low).max(), np.abs(high).max(), np.abs(codebooks).max())
    kind = np.float64 if 4 * width * int(largest) ** 2 < 1 << 53 else np.int64
    books = codebooks.astype(kind)
    for part in range(parts):
        book = books[part]
        maybe = short_lists(book, low[:, part].astype(kind), high[:, part].astype(kind), (total[:, part] / count[:, None]).astype(kind))
        for i, entries in enumerate(maybe):
            yield i, part, book, np.flatnonzero(entries), count[i]


def _block_vectors(batch: pa.RecordBatch, i: int, count: int, parts: int) -> np.ndarray:
    data = batch.column("vectors")[i].as_py()
    width = batch.column("low")[i].as_buffer().size // 8
    return np.frombuffer(data, np.int16 if len(data) == 2 * count * width else np.int32).reshape(count, parts, -1)


def _nearest(vectors: np.ndarray, book: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of a short list for each vector; of equally near ones the first."""
    if len(entries) == 1:
        return np.full(len(vectors), entries[0])
    listed = book[entries]
    return entries[((listed * listed).sum(1) - 2 * vectors.astype(book.dtype) @ listed.T).argmin(1)]


def _summer(codebooks: np.ndarray):
    """One round over a task's blocks: number and sum of the vectors assigned to each entry."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in (b for b in batches if b.num_rows):
            sums = np.frombuffer(b"".join(batch.column("total").to_pylist()), np.int64).reshape(-1, parts, width)
            held: dict[int, np.ndarray] = {}
            for i, part, book, entries, count in _assigned(codebooks, batch):
                if len(entries) == 1:
                    number[part, entries[0]] += count
                    total[part, entries[0]] += sums[i, part]
                    continue
                if i not in held:
                    held[i] = _block_vectors(batch, i, count, parts)
                vectors = held[i][:, part]
                chosen = _nearest(vectors, book, entries)
                number[part] += np.bincount(chosen, minlength=size)
                np.add.at(total[part], chosen, vectors)
        part, entry = np.nonzero(number)
        sums = total[part, entry]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(number[part, entry]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * width), pa.array(sums.reshape(-1))),
            ],
            ["part", "entry", "number", "total"],
        )

    return add_up


def _coder(codebooks: np.ndarray):
    """Code and error of every vector of a task's blocks."""
    parts = len(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy())])
            codes, error = np.zeros((first[-1], parts), np.uint8), np.zeros(first[-1], np.int64)
            held = [_block_vectors(batch, i, first[i + 1] - first[i], parts) for i in range(batch.num_rows)]
            for i, part, book, entries, _ in _assigned(codebooks, batch):
                vectors, rows = held[i][:, part], slice(first[i], first[i + 1])
                chosen = _nearest(vectors, book, entries)
                codes[rows, part] = chosen
                error[rows] += ((vectors - codebooks[part][chosen]) ** 2).sum(1)
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [
                    pc.list_flatten(batch.column("ids")), pc.list_flatten(batch.column("labels")),
                    pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()), pa.array(error),
                ],
                ["id", "label", "code", "error"],
            )

    return code


class VectorCodes(NamedTuple):
    """Codebooks as integers by part, entry and component, and the coded vectors (id, label, code, error)."""

    codebooks: np.ndarray
    codes: DataFrame

    def fingerprint(self) -> str:
        """SHA-256 of all codebook components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.codebooks.reshape(-1).tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector exists and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, block: int = BLOCK) -> VectorCodes:
    """Fit codebooks to all vectors (vec_id, embedding, label) and code every one.

    The codebooks start as the parts of the vectors with the smallest ids. A code has two hex digits a
    part; an error is a squared distance. Entries that get no vector stay as they are.

    Vectors that are null, empty or hold nulls, NaN or infinities have no row, nor have vectors of
    another length than that of the smallest id. Repeated rows are coded each; of repeated ids
    the smaller vector comes first. With fewer vectors than entries, codebooks are smaller. An empty table
    gives empty codebooks and no rows. Other columns are ignored. The length must be a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    rows = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")).filter(usable(F.col("vector")))
    # A bounded number of rows: it does not grow with the table.
    start = rows.select("id", "vector").orderBy("id", "vector").limit(max(entries, DIRECTION_ROWS)).toArrow()
    coded = f"id {id_type}, label {label_type}, code string, error long"
    if not start.num_rows:
        return VectorCodes(np.zeros((parts, 0, 0), np.int64), spark.createDataFrame([], coded))
    width = len(start.column("vector")[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("vector") == width)
    alike = start.filter(pc.equal(pc.list_value_length(start.column("vector")), width))
    first = _integers(alike.column("vector").combine_chunks(), width)
    codebooks = first[:entries].reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()

    centre = first.mean(0)
    directions = np.linalg.eigh((first - centre).T @ (first - centre))[1][:, ::-1][:, :DIRECTIONS]
    along = (first - centre) @ directions
    low = along.min(0)
    step = np.maximum((along.max(0) - low) / (1 << _BITS), 1e-9)
    with_place = StructType([*rows.schema.fields, StructField("place", LongType())])
    keyed = rows.mapInArrow(_keyed(centre, directions, low, step), with_place)
    # The id spreads a vector that very many rows share over several partitions.
    blocks = written(
        keyed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place")
        .mapInArrow(
            _blocker(width, block), f"ids array<{id_type}>, labels array<{label_type}>, vectors binary, low binary, high binary, total binary"
        ),
        "vector-blocks",
    )
    for _ in range(rounds):
        sums = blocks.mapInArrow(_summer(codebooks), "part int, entry int, number long, total array<long>")
        totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width // parts)]
        for part, entry, number, *total in sums.groupBy("part", "entry").agg(F.sum("number"), *totals).collect():
            codebooks[part, entry] = [t // number for t in total]
    return VectorCodes(codebooks, blocks.mapInArrow(_coder(codebooks), coded))


def error_by_label(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of the same label; rows without a label are one group."""
    codes = written(codes, "vector-codes")
    totals = written(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").alias("t")
    return codes.alias("c").join(totals, F.col("c.label").eqNullSafe(F.col("t.label"))).select("c.*", "label_error")
