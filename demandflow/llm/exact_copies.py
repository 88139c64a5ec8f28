"""Find texts that are equal but for white space.

Two passes over a Bloom filter keep most rows out of the shuffle. The first pass
finds the filter bits that more than one row sets; the second keeps as possible
copies the rows all of whose bits are such bits. Only those are compared by
digest. The filter can only name too many rows, never too few, so the result is
exact whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.tables import row_count, written

#: Filter bits for each row; two are set, so about 2 % of unique rows look repeated.
BITS_PER_ROW = 16
#: Words of 64 bits in the filter at most, which bounds what every executor gets to about 64 MB.
#: With more than 16 million rows more of them take the exact path, with the same result.
MAX_WORDS = 1 << 22

_BLANKS = (" ", "\n", "\t", "\r", "\x0b", "\x0c")


def without_space(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null becomes empty."""
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), _BLANKS, F.coalesce(text, F.lit("")))


def _bits(key: Column) -> Column:
    """The two bits that a key sets in its filter word."""
    return F.array(F.shiftrightunsigned(key, 52).bitwiseAND(63), F.shiftrightunsigned(key, 58).bitwiseAND(63)).cast("array<int>")


def repeat_filter(
    keys: DataFrame, bits_per_row: int = BITS_PER_ROW, max_words: int = MAX_WORDS, times: int = 2
) -> tuple[DataFrame, int]:
    """First pass: the filter words (word, filter) with the bits that ``times`` keys set, and the number of words.

    ``keys`` has one 64-bit ``key`` a row and is read twice, so it should be a written table.
    """
    n_words = min(max_words, max(64, 1 << (row_count(keys) * bits_per_row // 64).bit_length()))
    bits = (
        keys.select(F.col("key").bitwiseAND(n_words - 1).alias("word"), F.explode(F.array_distinct(_bits(F.col("key")))).alias("bit"))
        .groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= times)
        .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("filter"))
    )
    return written(bits, "repeat-filter"), n_words


def mark_repeated(rows: DataFrame, bits: DataFrame, n_words: int) -> DataFrame:
    """Second pass: add ``repeated``, false only where no other row has this ``key``."""
    first, second = (F.getbit(F.col("filter"), _bits(F.col("key"))[i]) for i in (0, 1))
    return (
        rows.withColumn("word", F.col("key").bitwiseAND(n_words - 1)).join(F.broadcast(bits), "word", "left")
        .withColumn("repeated", F.coalesce((first + second) == 2, F.lit(False)))
        .drop("word", "filter")
    )


def split_by_key(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``keys`` (of the same column, written), and those for which it cannot.

    Few rows of the first part are there in vain, so only it needs a join.
    """
    held = repeat_filter(keys.select(F.xxhash64(column).alias("key")), times=1)
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    marked = mark_repeated(rows.select(whole, F.xxhash64(F.col(f"`{column}`")).alias("key")), *held)
    return tuple(marked.filter(F.col("repeated") == there).select("row.*") for there in (True, False))


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``dropped`` (a written table); those without an id stay."""
    some, rest = split_by_key(docs, "doc_id", dropped)
    return rest.union(some.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns]))


def _best() -> Column:
    """Smallest for the row that stays: longest text, smallest doc_id (null last), first row."""
    return F.min(F.struct(
        (-F.col("length")).alias("a"), F.col("doc_id").isNull().alias("b"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"),
    ))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) with the document that stands for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space). The longest original text stays, then the smallest
    doc_id; of rows repeated in full, one stays. Null counts as empty,
    and all empty texts are copies of each other. Other columns are ignored.
    """
    plain = without_space(F.col("text"))
    digests = written(
        docs.select(
            "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"),
        ).select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("digest").alias("key")),
        "digests",
    )
    marked = mark_repeated(digests, *repeat_filter(digests))
    repeated = marked.filter("repeated")
    groups = written(
        repeated.groupBy("digest").agg(_best().alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", "best.keep_id", "best.keep_row", "group_size"),
        "copy-groups",
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")]
    compared = repeated.join(groups, "digest").withColumn("kept", F.col("row") == F.col("keep_row"))
    alone = marked.filter("not repeated").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    return alone.select(*columns).unionByName(compared.select(*columns))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text and any other columns) without copies; see ``exact_copies`` for which row stays.

    Texts that cannot have a copy pass straight through; only the others are shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    text, doc_id = F.col("document.text"), F.col("document.doc_id")
    digest = F.unhex(F.sha2(without_space(text).cast("binary"), 256))
    hashed = docs.select(row).select("document", digest.alias("digest")).withColumn("key", F.xxhash64("digest"))
    marked = mark_repeated(hashed, *repeat_filter(written(hashed.select("key"), "copy-keys")))
    repeated = marked.filter("repeated").select(
        "document", "digest", doc_id.alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("length"), F.lit(0).alias("row")
    )
    best = written(repeated.groupBy("digest").agg(_best().alias("best")).select("digest", (-F.col("best.a")).alias("length"), "best.keep_id"), "kept-copies")
    same = (F.col("r.digest") == F.col("k.digest")) & (F.col("r.length") == F.col("k.length")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # Rows repeated in full, id included, are still several here.
    first = repeated.alias("r").join(best.alias("k"), same, "left_semi").dropDuplicates(["digest"])
    return marked.filter("not repeated").select("document.*").unionByName(first.select("document.*"))
