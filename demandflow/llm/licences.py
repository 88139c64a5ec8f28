"""Find licence phrases in whole texts by votes on diagonals.

Every pair of neighbouring words is joined to the places where licence templates
hold the same pair. All hits of one occurrence lie on one diagonal: text position
minus template position. Diagonals side by side belong to one occurrence with
words added or left out. The text found there is then aligned with the template and
must hold the words that make it this licence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.llm.decontaminate import MATCH, align
from demandflow.llm.words import LETTERS, pieces, split_words, windows
from demandflow.session import ship_package

GRAM = 2
#: Words that may be missing or added before hits count as another occurrence.
DRIFT = 2
#: Share of a template's word pairs that an occurrence must hold, and of a perfect copy's alignment score.
COVER = 0.6
#: Needed words may stand so far before the aligned ones, as in "under the terms and conditions of the".
LEAD = 6
#: Conditions in a licence's short name: one more or less is another licence.
CONDITIONS = frozenset(("nc", "nd", "sa"))


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False
    #: Words without which an edited copy speaks of something else.
    needs: str = ""


#: Phrases that count only where all their words stand together.
BASE = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
#: Sentences of common licences and notices; edited copies count too.
SENTENCES = (
    Template("mit", "released under the mit license", needs="under mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "licensed under the apache license version 2 0", needs="under apache"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gnu", "this work is licensed under the gnu general public license version 3", needs="under gnu"),
    Template("gnu", "this program is free software you can redistribute it and or modify it"),
    Template("mozilla", "subject to the terms of the mozilla public license", needs="mozilla"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", needs="cc nc"),
    Template("cc-by-nc-nd", "licensed under cc by nc nd 4 0", needs="cc nc nd"),
    Template("cc-by-nc-sa", "licensed under cc by nc sa 4 0", needs="cc nc sa"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", needs="cc nd"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", needs="cc sa"),
    Template("creative-commons", "this work is licensed under a creative commons attribution license", needs="creative commons"),
)
#: Pairs of these words stand in any text and carry no vote.
_COMMON = frozenset("a and any are by for in is it of on or the this to under with you".split())
#: Stands for the end of a text; its position is the text's number of words.
_END = -1


def _template_table(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = [(_END, -1, 0, 1, "", False)]  # the end mark, as a template of its own
    for i, t in enumerate(templates):
        words = t.text.split()
        grams, at = windows(split_words(pa.array([t.text]), LETTERS), GRAM)
        votes = [(int(g), int(p)) for g, p in zip(grams.view(np.int64), at, strict=True) if t.exact or not _COMMON.issuperset(words[p : p + GRAM])]
        rows += [(g, i, p, len(votes), t.label, t.exact) for g, p in votes]
    return spark.createDataFrame(rows, "gram long, template int, place int, grams int, label string, exact boolean")


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), LETTERS).hashes


def _reach(templates: tuple[Template, ...]) -> int:
    """Words on each side of a hit that can belong to its occurrence: with more added, no alignment scores enough."""
    return 2 * max((len(t.text.split()) for t in templates), default=0) + LEAD


def _grams(templates: tuple[Template, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All word pairs of all texts with their positions, and an end mark for each text.

    Pairs of templates that allow edits bring the words around them.
    """
    reach = _reach(templates)
    edited = np.unique(np.concatenate([np.zeros(0, np.uint64), *(windows(split_words(pa.array([t.text]), LETTERS), GRAM)[0] for t in templates if not t.exact)]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in pieces(b)):
            words = split_words(piece.column("text"), LETTERS)
            grams, at = windows(words, GRAM)
            owner = np.searchsorted(words.first, at, side="right") - 1
            n = piece.num_rows
            index = np.concatenate([owner, np.arange(n)])
            place = np.concatenate([at - words.first[owner], np.diff(words.first)])
            values = np.concatenate([grams.view(np.int64), np.full(n, _END, np.int64)])
            row = piece.column("row").to_numpy(zero_copy_only=False)[index]
            # Only the end mark carries the document's id.
            ids = piece.column("doc_id").take(pa.array(np.arange(n)))
            doc_id = pa.concat_arrays([pa.nulls(len(owner), ids.type), ids])
            hit = np.isin(grams, edited)
            near = at[hit][:, None] + np.arange(-reach, reach)
            own = (near >= words.first[owner[hit]][:, None]) & (near < words.first[owner[hit] + 1][:, None])
            held = np.where(own, words.hashes[np.clip(near, 0, max(0, len(words.hashes) - 1))], np.uint64(0)) if len(near) else np.zeros(0, np.uint64)
            ends = np.cumsum(np.concatenate([[0], hit, np.zeros(n, bool)]), dtype=np.int64) * 2 * reach * 8
            around = pa.Array.from_buffers(pa.large_binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(held.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(row), doc_id, pa.array(place), pa.array(values), around], ["row", "doc_id", "position", "gram", "around"])

    return find


def _is_copy(templates: tuple[Template, ...]) -> Callable[[pa.Array, pa.Array, pa.Array, pa.Array], pa.Array]:
    """Whether the words around a hit are a copy of its template, edited or not.

    The function takes the template's number, the hit's place in it, the words around
    the hit and how far the occurrence's diagonals lie apart.
    """
    reach = _reach(templates)
    conditions = {w: _hashes(w)[0] for w in CONDITIONS}

    def check(template: pa.Array, place: pa.Array, around: pa.Array, spread: pa.Array) -> pa.Array:
        number, first, spread = (a.to_numpy(zero_copy_only=False) for a in (template, place, spread))
        good = np.ones(len(number), bool)
        for k in np.unique(number):
            if k < 0 or templates[k].exact:
                continue
            rows, words, needs = np.flatnonzero(number == k), _hashes(templates[k].text), templates[k].needs.split()
            text = np.frombuffer(b"".join(around.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), 2 * reach)
            column = np.arange(2 * reach)
            start = (reach - first[rows])[:, None]
            own = (column >= start - DRIFT) & (column < start + spread[rows][:, None] + len(words) + DRIFT)
            items = np.broadcast_to(words, (len(rows), len(words)))
            best, end = align(items, np.where(own, text, np.uint64(0)))
            # The same alignment from its end backwards tells where it begins.
            own &= column <= end[:, None]
            begin = 2 * reach - 1 - align(items[:, ::-1], np.where(own, text, np.uint64(0))[:, ::-1])[1]
            whole = (column >= begin[:, None] - LEAD) & (column <= end[:, None])
            good[rows] = best / (MATCH * len(words)) >= COVER
            for word in needs:
                good[rows] &= ((text == _hashes(word)[0]) & whole).any(1)
            if CONDITIONS.intersection(needs):
                name = (column >= begin[:, None]) & (column <= end[:, None] + 1)
                for word in CONDITIONS.difference(needs):
                    good[rows] &= ~((text == conditions[word]) & name).any(1)
        return pa.array(good)

    return check


def scan_licences(docs: DataFrame, sentences: tuple[Template, ...] = SENTENCES, base: tuple[Template, ...] = BASE) -> DataFrame:
    """One row per document (doc_id, text) with the licence phrases it holds.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (their first and last start, null without any), base_labels, labels
    (with those of the sentences; sorted, joined by commas) and score (the best
    cover of a template, 0 to 1). Null counts as empty and has no labels;
    repeated rows get a result each.
    """
    ship_package(docs.sparkSession)
    known = (*base, *sentences)
    templates = _template_table(docs.sparkSession, known)
    kind = docs.schema["doc_id"].dataType.simpleString()
    hits = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(_grams(known), f"row long, doc_id {kind}, position long, gram long, around binary")
        .join(F.broadcast(templates), "gram")
        .withColumn("start", F.col("position") - F.col("place"))
    )
    diagonals = hits.groupBy("row", "template", "label", "exact", "grams", "start").agg(
        F.collect_set("place").alias("places"), F.max("doc_id").alias("doc_id"), F.min(F.struct("place", "around")).alias("hit")
    )
    along = Window.partitionBy("row", "template").orderBy("start")
    step = (F.col("start") - F.lag("start", 1, -(1 << 40)).over(along) > F.when(F.col("exact") | (F.col("template") < 0), 0).otherwise(DRIFT)).cast("int")
    runs = diagonals.withColumn("step", step).withColumn("run", F.sum("step").over(along))
    found = (
        runs.groupBy("row", "template", "label", "exact", "grams", "run")
        .agg(
            F.max("doc_id").alias("doc_id"), F.min("start").alias("start"), (F.max("start") - F.min("start")).alias("spread"),
            F.min_by("hit", "start").alias("hit"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
        )
        .withColumn("cover", F.col("votes") / F.col("grams"))
        .filter(F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(COVER))
        .filter(F.arrow_udf(_is_copy(known), "boolean")("template", "hit.place", "hit.around", "spread"))
    )
    is_end = F.col("template") < 0
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max(F.when(is_end, F.col("start"))).alias("n_words"),
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        joined(F.col("exact")).alias("base_labels"), joined(~is_end).alias("labels"),
        F.coalesce(F.max(F.when(~is_end, F.col("cover"))), F.lit(0.0)).alias("score"),
    ).drop("row")
