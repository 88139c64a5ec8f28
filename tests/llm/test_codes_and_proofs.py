"""Token ids, vector codes and the hash tree against plain versions on made-up rows."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandflow.llm.manifest import audit, folded, manifest
from demandflow.llm.tokens import decode_tokens, encode_texts
from demandflow.llm.vector_codes import compress_vectors, error_by_label, hilbert_keys

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, key string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a list of digests, and each one's siblings up to it."""
    level, groups, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(a, min(a + 8, len(level))) for a in range(0, len(level), 8)]
        for run in runs:
            for node, leaf in ((n, leaf) for n in run for leaf in groups[n]):
                proofs[leaf] += [(level[s], s < node) for s in run if s != node] + [None]
        level, groups = [sha(*(level[n] for n in run)) for run in runs], [sum((groups[n] for n in run), []) for run in runs]
    return level[0], proofs


def made_up_documents():
    """Made-up rows: one language with most of them, single rows, null languages, null and empty values, repeated rows."""
    rng = random.Random(3)
    rows = [(i, f"Text {rng.random()}", "en" if i % 5 else rng.choice(["de", "é", None, ""]), rng.choice(["a", None]), i, "k") for i in range(700)]
    return [*rows, (900, None, "xx", "", None, "k"), (901, "a" * 300_000 + "É", "yy", "a", 1, "k"), (5, "again", "en", "a", 1, "k"), rows[7], rows[7]]


def test_documents_are_proven_by_their_hash_tree(spark):
    rows = made_up_documents()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(field, (r[0], r[3], r[2], r[4], text)))
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0], leaf(r, r[1])))
    tops, proofs = {}, {}
    for lang, leaves in trees.items():
        leaves.sort()
        tops[lang], proofs[lang] = plain_tree([x[1] for x in leaves])
    order = sorted(tops, key=lambda x: (x is not None, (x or "").encode()))
    root, above = plain_tree([tops[x] for x in order])

    want = []
    for lang, leaves in trees.items():
        for (doc_id, digest), proof in zip(leaves, proofs[lang], strict=True):
            siblings = [p[0] for p in [*proof, *above[order.index(lang)]] if p]
            want.append((doc_id, digest, tops[lang], root, sha(*siblings)))
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = audit(spark.createDataFrame(rows, DOCUMENT), changed).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    intact = {leaf(r, r[1]): r[0] % 2 == 1 or r[1] is None or r[1] == r[1].lower() for r in rows}
    assert all(r.verified == intact[r.leaf] and r.verified == (r.folded_root == root) for r in got)


@pytest.mark.parametrize("n", [0, 1, 8, 9, 65])
def test_hash_trees_of_every_height(spark, n):
    docs = spark.createDataFrame([(i, "t", "en", "s", 1, "k") for i in range(n)], DOCUMENT)
    rows = manifest(docs).select("leaf", "subroot", "root", folded(F.col("leaf"), F.col("steps")).alias("again")).collect()
    assert len(rows) == n
    assert all(r.again == r.root == r.subroot for r in rows)
    assert n != 1 or rows[0].root == rows[0].leaf


def plain_codes(vectors, entries, rounds=4):
    """Codes, errors and codebooks in plain integer arithmetic."""
    values = [[int(np.floor(1024 * np.float64(x))) for x in v] for _, v in vectors]
    width = len(values[0]) // 4
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in values] for p in range(4)]
    books = [c[:entries] for c in cut]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p in range(4):
            chosen = [nearest(v, books[p]) for v in cut[p]]
            groups = {e: [v for v, c in zip(cut[p], chosen, strict=True) if c == e] for e in set(chosen)}
            books[p] = [tuple(sum(x) // len(groups[e]) for x in zip(*groups[e], strict=True)) if e in groups else b for e, b in enumerate(books[p])]
    chosen = [[nearest(cut[p][i], books[p]) for p in range(4)] for i in range(len(values))]
    error = [sum(far(cut[p][i], books[p][c[p]]) for p in range(4)) for i, c in enumerate(chosen)]
    return ["".join(f"{e:02x}" for e in c) for c in chosen], error, [x for b in books for e in b for x in e]


def test_vector_codes(spark):
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(5, 8))
    rows = [(i, (middle[i % 5] + rng.normal(size=8) / 8).astype(np.float32).tolist(), None if i % 7 == 0 else i % 3, "k") for i in range(900)]
    # Made-up hot vector, ties, and vectors that cannot be used.
    rows += [(1000 + i, rows[3][1], 1, "k") for i in range(300)] + [rows[5]]
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [1.0] * 7 + [float("inf")], [1.0] * 4]
    table = [*rows, *[(2000 + i, v, 1, "k") for i, v in enumerate(odd)]]
    random.Random(1).shuffle(table)
    compressed = compress_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, key string"), entries=40, block=16)
    rows.sort(key=lambda r: r[0])
    codes, error, components = plain_codes([(r[0], r[1]) for r in rows], 40)
    assert compressed.codebooks.reshape(-1).tolist() == components
    assert compressed.fingerprint() == sha(",".join(map(str, components)))
    got = error_by_label(compressed.codes).collect()
    assert sorted((r.id, r.code, r.error) for r in got) == sorted(zip((r[0] for r in rows), codes, error, strict=True))
    by_label = {}
    for r, e in zip(rows, error, strict=True):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    assert all(r.label_error == by_label[r.label] for r in got)


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert error_by_label(compress_vectors(spark.createDataFrame([], schema)).codes).count() == 0
    few = compress_vectors(spark.createDataFrame([(1, [0.5] * 4, 1), (2, [-0.5] * 4, None)], schema))
    assert sorted(tuple(r) for r in few.codes.collect()) == [(1, 1, "00000000", 0), (2, None, "01010101", 0)]


def test_neighbours_on_the_hilbert_curve_are_neighbours_in_the_grid():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_token_ids_equal_those_of_exact_merging(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(9)
    letters = "aaabbcdeefghiinnorrstttuwyz'ABéßİſ́  \x1c\x85\xa0<|>/漢字かな🙂0123½²!!?-.\n\tÅΣς"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", " \n", "x<|endoftext|>y <|startoftext|><|endoftext|>", "</w> 's 'LL", "ab" * 9000, "It's here. " * 150_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    library = Tokenizer.from_file(path)
    got = decode_tokens(encode_texts(docs, path), path).collect()
    assert len(got) == len(texts)
    for row, ids in zip(sorted(got), (e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)), strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).count() == 0
