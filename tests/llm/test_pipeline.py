"""The corpus pipeline from start to end, and columns of the documents that bear names which stages use."""

import random

import corpus_pipeline
from demandflow.llm.decontaminate import drop_leaks
from demandflow.llm.exact_copies import drop_exact_copies
from demandflow.llm.mixing import mixed_documents
from demandflow.llm.near_copies import drop_near_copies

CLASHES = ("key", "word", "repeated", "positions", "taken", "row", "filter")


def own_values(doc_id):
    return {c: f"{c} of {doc_id}" for c in CLASHES}


def test_stages_keep_the_documents_own_columns(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(60)) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", texts[2], "", None]
    rows = [(i, t, rng.choice(["a", "b"]), *own_values(i).values()) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHES))
    item = spark.createDataFrame([(1, texts[5])], "item_id long, text string")
    stages = {"exact": drop_exact_copies(docs), "near": drop_near_copies(docs), "leaks": drop_leaks(docs, item), "mix": mixed_documents(docs)}
    for name, kept in stages.items():
        got = kept.collect()
        assert len(got) < len(rows), name
        assert all({c: r[c] for c in CLASHES} == own_values(r.doc_id) for r in got), name
        assert name == "mix" or kept.columns == docs.columns
    assert {"mix_taken", "mix_positions"} <= set(stages["mix"].columns)


def test_pipeline_over_a_folder(spark, data_root):
    mix = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    rows = mix.select("doc_id", "taken", "positions").collect()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert 0 < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows)
    assert [r.positions[0] for r in rows] == sorted(r.positions[0] for r in rows)
    assert set(docs.columns) < set(mix.columns)
