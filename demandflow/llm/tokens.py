"""Encode whole texts with a byte-pair vocabulary that marks word ends, and decode them.

Merging pairs one by one is the slow, exact way to split a word into tokens. Here the
longest tokens that fit are proposed from left to right. A split is the one that merging
would give exactly if every two neighbours could stand side by side: no merge across their border comes
before the merges that made them. That is checked for all neighbours of all
new words at once, and only words that fail are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.session import ship_package

#: Stands for the end of a word inside this module; no byte is written so.
_END = "\n"
#: Text bytes that are split at once; a longer run without blanks is one piece of its own.
PIECE_BYTES = 1 << 20
#: Bytes of known words after which a process forgets them and starts anew.
KNOWN_BYTES = 3 << 25
#: Words of more letters are merged one at a time, in a time that hardly exceeds their length.
LONG_WORD = 64
_NEVER = 1 << 40
_BLANKS = b" \t\n\r\x0b\x0c"
#: Printable characters on whose classes and lower case all Unicode versions agree.
_COMMON = regex.compile(r"[!-~\xa1-\xff]+")


class Vocabulary:
    """The tokens and merges of a ``tokenizers`` file, and the splitting of words by them."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        tokenizer, content = Tokenizer.from_str(definition), json.loads(definition)
        model = content["model"]
        mark = model.get("end_of_word_suffix")
        unlike = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")]
        if model["type"] != "BPE" or not mark or any(unlike) or content["decoder"]:
            raise ValueError("only byte-pair vocabularies with a word-end mark and without a decoder are supported")
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.pattern = _plain_pattern(content)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = model["vocab"] | self.special
        self.names = np.full(max(ids.values()) + 1, "", object)
        self.names[list(ids.values())] = list(ids)

        inner = lambda name: name[: -len(mark)] + _END if name.endswith(mark) and name != mark else name
        self.ids = {inner(name): i for name, i in model["vocab"].items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([self.ids[inner(a)] for a, _ in pairs], np.int64)
        self.right = np.array([self.ids[inner(b)] for _, b in pairs], np.int64)
        self.made = made = np.array([self.ids[inner(a) + inner(b)] for a, b in pairs], np.int64)
        #: When each token is made: the place of its merge, or -1 for a single byte.
        self.born = np.full(len(self.names), -1, np.int64)
        self.born[made] = np.arange(len(made))
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(zip(self.left.tolist(), self.right.tolist(), made.tolist(), strict=True))}
        codes = self.left * len(self.names) + self.right
        self.order = np.argsort(codes, kind="stable")
        self.codes = codes[self.order]
        # Each byte's letter in the vocabulary; the ends of words are not bytes.
        self.letters = {i: c for i, c in enumerate(_byte_letters())}

        # Proposals may use a token only if merging its own bytes gives that token.
        sound = np.ones(len(self.names), bool)
        sound[made] = self.fit(self.left, self.right, joined=True)
        ordered = len(set(made.tolist())) == len(made) and bool((self.born[made] > np.maximum(self.born[self.left], self.born[self.right])).all())
        for a, b, c in zip(self.left, self.right, made, strict=True):
            sound[c] &= sound[a] and sound[b]
        #: Every beginning of a token that may be proposed, with the token if it is whole.
        self.beginnings: dict[str, int] = {}
        for name, i in self.ids.items():
            if sound[i] and (ordered or self.born[i] < 0):
                for end in range(1, len(name)):
                    self.beginnings.setdefault(name[:end], -1)
                self.beginnings[name] = i
        self.ordered = ordered

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of the merge of tokens a and b among all merges."""
        code = a * len(self.names) + b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.order[at], _NEVER)

    def fit(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether tokens a and b stay apart when the text of both is merged; ``joined`` leaves their own merge out.

        Both are taken apart again, latest merge first. Whatever touches
        the border at a time must not merge before one of the two is taken up by its own side.
        """
        a, b = a.copy(), b.copy()
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        good = np.ones(len(a), bool)
        active = np.arange(len(a))
        first = joined
        while len(active):
            x, y = a[active], b[active]
            if not first:
                rank = self.rank(x, y)
                # Of equal merges the left one comes first.
                good[active[(rank < until_a[active]) & (rank <= until_b[active]) & (rank < _NEVER)]] = False
            first = False
            born_x, born_y = self.born[x], self.born[y]
            back_a = born_x > born_y
            back_b = ~back_a & (born_y >= 0)
            until_a[active[back_a]], until_b[active[back_b]] = born_x[back_a], born_y[back_b]
            a[active[back_a]], b[active[back_b]] = self.right[born_x[back_a]], self.left[born_y[back_b]]
            active = active[(back_a | back_b) & good[active]]
        return good

    def propose(self, word: str) -> list[int]:
        """The longest tokens that fit, from left to right."""
        tokens, begin, last, beginnings = [], 0, len(word) - 1, self.beginnings
        while begin < last:
            end = begin + 1
            while (token := beginnings.get(word[begin:end])) is not None:
                # The last byte is never parted from the word's end.
                if token >= 0 and end != last:
                    best, stop = token, end
                if end > last:
                    break
                end += 1
            tokens.append(best)
            begin = stop
        return tokens

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Split words exactly, by one merge in every word at a time: the earliest, and of equal ones the leftmost."""
        size = np.array([len(w) - 1 for w in words])
        width = int(size.max()) + 1
        tokens = np.full((len(words), width), -1, np.int64)
        tokens[np.arange(width) < size[:, None]] = [self.ids[t] for w in words for t in (*w[:-2], w[-2:])]
        ranks = np.full(tokens.shape, _NEVER)
        paired = np.arange(width - 1) < size[:, None] - 1
        ranks[:, :-1][paired] = self.rank(tokens[:, :-1][paired], tokens[:, 1:][paired])
        out: list[list[int]] = [[]] * len(words)
        row, place = np.arange(len(words)), np.arange(width)
        while len(row):
            at = ranks.argmin(1)
            rank = ranks[np.arange(len(row)), at]
            done = rank == _NEVER
            for i, split in zip(row[done].tolist(), tokens[done].tolist(), strict=True):
                out[i] = split[: split.index(-1)]
            row, at, rank, tokens, ranks = row[~done], at[~done], rank[~done], tokens[~done], ranks[~done]
            each = np.arange(len(row))
            tokens[each, at] = self.made[rank]
            kept = np.minimum(place + (place > at[:, None]), width - 1)
            tokens, ranks = np.take_along_axis(tokens, kept, 1), np.take_along_axis(ranks, kept, 1)
            before = at > 0
            ranks[each[before], at[before] - 1] = self.rank(tokens[each[before], at[before] - 1], tokens[each[before], at[before]])
            after = tokens[each, at + 1]
            ranks[each, at] = np.where(after < 0, _NEVER, self.rank(tokens[each, at], after))
        return out

    def merge(self, word: str) -> list[int]:
        """Split one word exactly, with the possible merges in a heap."""
        tokens: list[int | None] = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges = self.merges
        waiting = [(merges[p][0], i, merges[p][1], p) for i, p in enumerate(zip(tokens, tokens[1:], strict=False)) if p in merges]
        heapq.heapify(waiting)
        while waiting:
            _, i, made, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = made, None
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(tokens) and (pair := (tokens[left], tokens[right])) in merges:
                    rank, made = merges[pair]
                    heapq.heappush(waiting, (rank, left, made, pair))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of every word, given in the vocabulary's letters without the end mark."""
        words = [w + _END for w in words]
        split = [self.propose(w) for w in words]
        size = np.array([len(s) for s in split], np.int64)
        tokens = np.array([t for s in split for t in s], np.int64)
        owner = np.repeat(np.arange(len(words)), size)
        border = np.flatnonzero(owner[1:] == owner[:-1])
        unlike = ~self.fit(tokens[border], tokens[border + 1]) if self.ordered else np.ones(len(border), bool)
        failed = np.unique(owner[border[unlike]]).tolist()
        short = [i for i in failed if len(words[i]) <= LONG_WORD]
        for i, exact in zip(short, self.merge_all([words[i] for i in short]) if short else [], strict=True):
            split[i] = exact
        for i in failed:
            if len(words[i]) > LONG_WORD:
                split[i] = self.merge(words[i])
        return split

    def words_of(self, text: str) -> list[str]:
        """The words of a text without special tokens, each byte as a letter of the vocabulary."""
        if self.pattern and _COMMON.fullmatch(text):
            words = self.pattern.findall(text.lower())
            return words if text.isascii() else [w.encode().decode("latin-1").translate(self.letters) for w in words]
        return [w for w, _ in self.split(self.normalize(text))]

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The packed ids of every chunk of text between blanks."""
        found: list[list[int | str]] = []
        together = b" ".join(chunks).decode()
        special = any(name in together for name in self.special)
        for chunk in together.split(" "):
            # A special token's name in a text stands for the token.
            if special and any(name in chunk for name in self.special):
                rest: list[int | str] = [chunk]
                for name, token in self.special.items():
                    rest = [p for r in rest for p in (_between(r, name, token) if isinstance(r, str) else [r])]
                found.append([w for r in rest for w in (self.words_of(r) if isinstance(r, str) else [r])])
            else:
                found.append(self.words_of(chunk))
        words = list({w for f in found for w in f if isinstance(w, str)})
        known: dict[int | str, list[int]] = dict(zip(words, self.encode_words(words), strict=True)) if words else {}
        known |= {i: [i] for i in self.special.values()}
        size = [sum(len(known[w]) for w in f) for f in found]
        packed = np.fromiter((t for f in found for w in f for t in known[w]), "<u4", sum(size)).tobytes()
        ends = (4 * np.cumsum(size, dtype=np.int64)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _byte_letters() -> str:
    """The letters that stand for the bytes 0 to 255: printable ones for themselves, the others counted on from 256."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(other)) for b in range(256))


def _plain_pattern(content: dict):
    """The pattern of words, if texts are only lower-cased and split by it; None if the file asks for anything else."""
    steps = (content["normalizer"] or {}).get("normalizers", []), (content["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [[s["type"] for s in part] for part in steps] != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
        return None
    (_, blanks, _), (split, letters) = steps
    usual = blanks["pattern"] == {"Regex": r"\s+"} and split["behavior"] == "Removed" and split["invert"]
    plain = usual and not letters["add_prefix_space"] and not letters["use_regex"]
    return regex.compile(split["pattern"]["Regex"]) if plain else None


def _between(text: str, name: str, token: int) -> Iterator[int | str]:
    first, *others = text.split(name)
    yield first
    for other in others:
        yield token
        yield other


def _cut(text: bytes) -> Iterator[bytes]:
    """Pieces of about PIECE_BYTES that end before a blank."""
    at = 0
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and text[end] not in _BLANKS:
            end += 1
        yield text[at:end]
        at = end


class Encoder:
    """Encodes texts, and remembers words up to a bounded number of bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known, self.size = vocabulary, {}, 0

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of every text."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for row, text in enumerate(texts):
            for piece in _cut(text):
                waiting.append((row, piece.split()))
                size += len(piece)
                if size >= PIECE_BYTES:
                    self._encode(waiting, out)
                    waiting, size = [], 0
        self._encode(waiting, out)
        return [b"".join(o) for o in out]

    def _encode(self, pieces: list[tuple[int, list[bytes]]], out: list[list[bytes]]) -> None:
        if self.size > KNOWN_BYTES:
            self.known, self.size = {}, 0
        known = self.known
        new = [c for c in set().union(*(chunks for _, chunks in pieces)) if c not in known]
        ids = self.vocabulary.encode_chunks(new) if new else []
        known.update(zip(new, ids, strict=True))
        self.size += sum(map(len, new)) + sum(map(len, ids)) + 180 * len(new)
        for row, chunks in pieces:
            out[row].append(b"".join(map(known.__getitem__, chunks)))


_LOADED: dict[int, Encoder] = {}


def _encoder(definition) -> Encoder:
    """The encoder of a broadcast definition, built once in each Python process."""
    key = hash(definition.value)
    if key not in _LOADED:
        _LOADED[key] = Encoder(Vocabulary(definition.value))
    return _LOADED[key]


def _definition(spark: SparkSession, path: str):
    """Send the tokenizer's file, a few megabytes of fixed size, to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document (doc_id, text) with n_tokens and token_ids, the ids packed as little-endian 32-bit integers.

    ``tokenizer`` is the path of a ``tokenizers`` file. The ids are those of that library
    without added special tokens, truncation or padding. Null texts count as
    empty and have no tokens. Very long texts are worked on in pieces. Repeated rows are encoded each,
    an empty table gives no rows, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    definition = _definition(docs.sparkSession, tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                some = batch.slice(row, 256)
                ids = _encoder(definition)([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in some.column("text")])
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, token_ids binary")


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to a table from ``encode_texts``.

    The vocabulary has no decoder, so its tokens are joined by one space, special ones included.
    Null ids stand for no tokens and give an empty text.
    """
    ship_package(encoded.sparkSession)
    definition = _definition(encoded.sparkSession, tokenizer)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = None
        for batch in batches:
            names = pa.array(_encoder(definition).vocabulary.names, pa.string()) if names is None else names
            for row in range(0, batch.num_rows, 256):
                some = batch.slice(row, 256)
                packed = [i or b"" for i in some.column("token_ids").to_pylist()]
                first = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                tokens = names.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(first), tokens), " ")
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [*some.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.select("*", F.lit("").alias("decoded")).schema)
