"""Copies, near copies, repeated passages and lines against brute force on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from demandflow.llm.exact_copies import drop_exact_copies, exact_copies
from demandflow.llm.line_copies import near_copied_lines
from demandflow.llm.near_copies import bands_for, drop_near_copies, near_copies
from demandflow.llm.passages import remove_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sample_texts():
    """Made-up texts: random words, copies with other blanks, edited copies, shared passages, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(50)
    edited = []
    for k in range(30):
        words = base.split()
        for _ in range(k % 8):
            words[rng.randrange(120)] = word()
        edited.append(" ".join(words))
    odd = [None, "", " \n\t", "a", "a", "one two three", "is so " * 60, "x " * 36, passage, text(30_000)]
    shared = [f"{text(20)} {passage} {text(9)}" for _ in range(6)]
    lines = ["\n".join([text(8), text(8), "same line of seven words in all", ""]) for _ in range(6)]
    lines += [f"same line of {word()} words in all\nsame line of words in all\n{text(6)}" for _ in range(5)]
    texts = [text(60), *odd, *edited, base.replace(" ", "\n "), base + " ", *shared, *lines]
    return list(enumerate(texts)) + [(1, None), (12, edited[1]), (None, base)]


def test_exact_copies(make_docs):
    rows = sample_texts()
    got = exact_copies(make_docs(rows)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    sizes = Counter(hashlib.sha256(p.encode()).hexdigest() for p in plain)
    assert Counter(r.text_sha256 for r in got) == sizes
    assert all(r.group_size == sizes[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys(sizes, 1)
    best = {}
    for (i, t), p in zip(rows, plain, strict=True):
        key = (-len(t or ""), i is None, i or 0)
        digest = hashlib.sha256(p.encode()).hexdigest()
        best[digest] = min(best.get(digest, key), key)
    assert all((r.keep_id or 0) == best[r.text_sha256][2] for r in got)


def test_drop_exact_copies_keeps_one_row_of_each_text(make_docs):
    docs = make_docs(sample_texts())
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    plain = [re.sub(r"\s", "", r.text or "") for r in kept.collect()]
    assert len(plain) == len(set(plain)) == len({re.sub(r"\s", "", t or "") for _, t in sample_texts()})


@pytest.mark.parametrize("block", [1000, 5])
def test_near_copies(make_docs, block):
    rows = sample_texts()[:-3]
    sets = []
    for _, t in rows:
        w = WORDS.findall(t or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    like = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    n = len(rows)
    root, before = list(range(n)), None
    near = [[j for j in range(n) if j != i and like(sets[i], sets[j])] for i in range(n)]
    while root != before:
        before, root = root, [min([root[i], *(root[j] for j in near[i])]) for i in range(n)]
    got = {r.doc_id: r for r in near_copies(make_docs(rows), block=block).collect()}
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == {i: (root[i], len(near[i])) for i in range(n)}
    assert all(r.class_size == root.count(r.class_id) for r in got.values())


def test_drop_near_copies(make_docs):
    docs = make_docs(sample_texts()[:-3])
    ids = {r.doc_id for r in drop_near_copies(docs).collect()}
    assert ids == {r.class_id for r in near_copies(docs).collect()}


def test_bands_reach_the_recall():
    bands, rows = bands_for(0.8)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995 and bands * rows <= 128


def test_remove_passages(make_docs):
    rows = [r for r in sample_texts() if r[0] is not None]
    texts = [WORDS.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, _), w in zip(rows, texts, strict=True):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want[doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    assert Counter(map(tuple, remove_passages(make_docs(rows, "doc")).collect())) == want


def test_near_copied_lines(make_docs):
    rows = sample_texts()[:-3]
    seen, want = [], {}

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    for doc_id, t in rows:
        want[doc_id] = []
        for k, line in enumerate((t or "").split("\n")):
            w = WORDS.findall(line)
            if w and any(near(w, s) for s in seen):
                want[doc_id].append(k)
            if w:
                seen.append(w)
    got = {r.doc_id: r for r in near_copied_lines(make_docs(rows, "row")).collect()}
    assert {i: r.dropped for i, r in got.items()} == want
    assert all(r.n_lines == len((t or "").split("\n")) for (i, t), r in ((row, got[row[0]]) for row in rows))


def test_near_copied_short_lines(make_docs):
    rng = random.Random(8)
    lines = ["Subscribe to our newsletter", "Subscribe to our newsleter", "Subscribe  to our\tnewsletter", "今天的天气非常好我们去公园", "今天的天气非常坏我们去公园", "page 1", "page 2", "aaaaaaaaaa", "aaaaaaaaa"]
    for _ in range(60):
        line = list(rng.choice(["naïve Straße 𝄞 übung", "read more here", "données privées", "一二三四五六七八九十百千", "abababab abab"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(line))
            line[at : at + rng.randrange(2)] = rng.choice(["", "é", "b", "二", " ", "𝄞"])
        lines.append("".join(line))

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 10 or max(a.count(" "), b.count(" ")) > 3:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    plain = [" ".join(WORDS.findall(t)) for t in lines]
    want = [k for k, t in enumerate(plain) if t and any(near(t, s) for s in plain[:k])]
    assert {1, 2, 4} <= set(want) and not {6, 8} & set(want)
    docs = make_docs([(0, "\n".join(lines[:30])), (1, "\n".join(lines[30:]))])
    got = {r.doc_id: r.dropped for r in near_copied_lines(docs).collect()}
    assert got[0] + [k + 30 for k in got[1]] == want


@pytest.mark.parametrize("find", [exact_copies, near_copies, remove_passages, near_copied_lines, drop_exact_copies, drop_near_copies])
def test_empty_table(make_docs, find):
    assert find(make_docs([])).collect() == []
