"""Mix sources to target weights along a curriculum.

Each source gets a share of the mix by weight and a schedule that says how its
share changes while training proceeds. The schedule's integral is the source's
cumulative token demand; its inverse turns a document's place in its source
into a training position between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.llm.exact_copies import split_by_key
from demandflow.llm.tables import written

WEIGHTS = (5.0, 2.0, 1.0)
#: Relative change of a source's rate from the start to the end of training, by weight class.
TILTS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
#: Each source's documents are summed in this many slices before they are put in order.
SLICES = 4096

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but blanks, tabs and line ends); 0 for null.

    Every word, with the space around it, shrinks to one character, so no list of words is built.
    """
    shrunk = F.regexp_replace(text, f"[{_SPACE}]*+[^{_SPACE}]++[{_SPACE}]*+", "x")
    return F.when(text.rlike(f"[^{_SPACE}]"), F.length(shrunk)).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target of every source from its size (columns source, source_size).

    Sources in code-point order, null last, take the weights in turn. Targets
    add up to the total size. A target never exceeds ``max_repeats`` times its
    source; what it leaves over is shared among the rest by weight. That is a
    common level per unit of weight, found from running sums over the sources.
    The table of sources has one row each, so one ordered pass over it is small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") + 1)
    ranked = (
        sizes.withColumn("turn", ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, rest = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    every = fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spare = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", spare / F.sum("weight").over(rest))
    level = F.max("level").over(every)
    return levels.select(
        "source", "source_size", "turn", F.least("most", F.col("weight") * level).alias("target")
    )


def position_of(share: Column, tilt: Column) -> Column:
    """Training time at which a source has had ``share`` of its tokens.

    The source's rate is ``1 + tilt * (2 t - 1)``, whose integral
    ``(1 - tilt) t + tilt t^2`` is inverted here.
    """
    b = 1 - tilt
    return F.when(tilt == 0, share).otherwise((F.sqrt(b * b + 4 * tilt * share) - b) / (2 * tilt))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    max_repeats: int = MAX_REPEATS,
    slices: int = SLICES,
) -> DataFrame:
    """One row per document (doc_id, source, text): how much of it the mix takes, and when.

    Returns doc_id, size (words), source_size, target, taken (words taken,
    repeats counted) and positions (training time of each pass), sorted by the
    first position; documents that are not taken come last. A source is
    read in a fixed pseudo-random order, again and again until its target is
    reached; the document at the end is cut there, so a source misses its target by under one word.

    Null or empty texts have size 0 and are never taken; a null source is a
    source of its own; repeated rows count as documents of their own. An empty
    table gives an empty result.
    """
    text, doc_id = F.col("text"), F.col("doc_id")
    sized = written(
        docs.select(
            doc_id, "source", word_count(text).alias("size"),
            F.xxhash64(F.lit(7), doc_id, F.length(text)).alias("draw"),
        ).withColumn("slice", F.pmod("draw", F.lit(slices)).cast("int")),
        "mix-sizes",
    )
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    in_source = Window.partitionBy("source").orderBy("slice")
    offsets = by_slice.withColumn("offset", F.sum("slice_size").over(in_source) - F.col("slice_size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    offsets = written(
        offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select("o.source", "slice", "offset", "source_size", "target", "turn"),
        "mix-offsets",
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size")
    placed = sized.withColumn("inner", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    size, source_size, target = F.col("size"), F.col("source_size"), F.col("target")
    begin = F.col("offset") + F.col("inner")
    quota = F.round(target).cast("long")
    passes = F.sequence(F.lit(0), F.lit(max_repeats))
    takes = F.transform(passes, lambda p: F.greatest(F.lit(0).cast("long"), F.least(size, quota - p * source_size - begin)))
    tilt = F.element_at(F.array(*map(F.lit, map(float, tilts))), F.col("turn") % len(tilts) + 1)
    starts = F.filter(passes, lambda p: (size > 0) & (p * source_size + begin < quota))
    return (
        placed.alias("d")
        .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slice") == F.col("o.slice")))
        .select(
            "doc_id", "size", "source_size", "target",
            F.aggregate(takes, F.lit(0).cast("long"), lambda a, b: a + b).alias("taken"),
            F.transform(starts, lambda p: position_of((p * source_size + begin) / quota, tilt)).alias("positions"),
        )
        .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``taken`` and ``positions`` from ``mix_sources``, in training order.

    Rows with equal doc_id are one document here, so ids should be unique; rows without an id are left out.
    Documents that have a column of one of these names keep it, and the mix's is led by ``mix_``.
    """
    names = {c: f"mix_{c}" if c in docs.columns else c for c in ("taken", "positions")}
    chosen = mix_sources(docs).filter("taken > 0").select("doc_id", "taken", "positions").dropDuplicates(["doc_id"])
    chosen = written(chosen.withColumnsRenamed(names), "mixed")
    some, _ = split_by_key(docs, "doc_id", chosen)
    return some.join(chosen, "doc_id").orderBy(F.element_at(names["positions"], 1), "doc_id")
