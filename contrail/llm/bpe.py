"""Byte-pair encoding and decoding in batched numpy merge rounds.

Reads the JSON file of a byte-level BPE whose words end in a suffix and whose
normaliser lower-cases. Distinct words are encoded together: the symbols of all
of them lie in one flat array, and each round merges, in every word, all
occurrences of its lowest-ranked pair. Ranks come from a binary search over the
sorted pair keys.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table
from contrail.llm.words import slices

# Unicode white space; control characters U+001C to U+001F are not part of it.
SPACE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
NO_RANK = np.iinfo(np.int64).max
KNOWN_WORDS = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Token strings by id, sorted merge keys, and the special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        end = model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int64)
        self.last = np.array([ids[c + end] for c in characters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The token ids of each non-empty word."""
    if not words:
        return []
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    length = np.array([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    symbols = vocabulary.inner[data]
    ends = np.cumsum(length) - 1
    symbols[ends] = vocabulary.last[data[ends]]
    word = np.repeat(np.arange(len(words)), length)
    done_words, done_symbols = [], []
    while len(symbols):
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1] = np.where(word[1:] == word[:-1], vocabulary.pair_ranks(symbols[:-1], symbols[1:]), NO_RANK)
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
        final = best == NO_RANK
        done_words.append(word[final])
        done_symbols.append(symbols[final])
        merge = (rank == best) & ~final
        # In a run such as "aaa" the same pair overlaps itself: take every other.
        place = np.arange(len(merge))
        opens = merge & ~np.append(False, merge[:-1])
        merge &= (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
        symbols = np.where(merge, vocabulary.merged[np.where(merge, rank, 0)], symbols)
        keep = ~final & ~np.append(False, merge[:-1])
        symbols, word = symbols[keep], word[keep]
    words_of, ids = np.concatenate(done_words), np.concatenate(done_symbols)
    order = np.argsort(words_of, kind="stable")
    return np.split(ids[order].astype(np.int32), np.cumsum(np.bincount(words_of, minlength=len(words)))[:-1])


class Encoder:
    """Splits texts into words and looks their tokens up, encoding each new
    word once. At most ``KNOWN_WORDS`` words are remembered between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(WORD)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.forget()

    def forget(self) -> None:
        self.number = {name: i for i, name in enumerate(self.vocabulary.special)}
        self.ids = [np.array([i], np.int32) for i in self.vocabulary.special.values()]

    def words(self, text: str) -> list[str]:
        """The words of a text. A special token's name is a word of its own;
        no other word can equal it, since words mix no letters with signs."""
        if self.special and self.special.search(text):
            out, at = [], 0
            for found in self.special.finditer(text):
                out += [*self.words(text[at : found.start()]), found[0]]
                at = found.end()
            return out + self.words(text[at:])
        # Lower-casing letter by letter: a final sigma gets no form of its own.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and where each text's ids start (one more entry)."""
        if len(self.ids) > KNOWN_WORDS:
            self.forget()
        split = [self.words(t) for t in texts]
        new = sorted({w for words in split for w in words} - self.number.keys())
        self.number.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self.ids += encode_words(new, self.vocabulary)
        size = np.array([len(i) for i in self.ids])
        flat, begin = np.concatenate(self.ids), np.cumsum(size) - size
        found = np.fromiter((self.number[w] for words in split for w in words), np.int64)
        count = size[found]
        at = np.cumsum(count) - count
        ids = flat[np.arange(count.sum()) - np.repeat(at - begin[found], count)]
        words_before = np.cumsum([0, *map(len, split)])
        return ids, np.append(at, len(ids))[words_before]


def encoded(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its text replaced by the ids of its tokens, as is a column
    that has their name. The driver reads the vocabulary file at ``path``; a
    broadcast takes it to the tasks."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(path))
    kept = [f for f in docs.schema.fields if f.name not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for first, part in slices(batch.column(text)):
                values, offsets = encoder(pc.fill_null(part, "").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
                columns = [batch.column(f.name).slice(first, len(part)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, lists], [*[f.name for f in kept], ids])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(encode, f"{schema}{ids} array<int>")


def decoded(tokens: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text of its ids added: token strings, special ones
    included, joined by single spaces. Null ids give a null text. A column named
    ``text`` is replaced."""
    tokens = tokens.drop(text)
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Vocabulary(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(vocabulary.value.tokens)
        for batch in batches:
            lists = batch.column(ids)
            names = pa.ListArray.from_arrays(lists.offsets, strings.take(lists.values), mask=lists.is_null() if lists.null_count else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(names, " ")], [*batch.schema.names, text])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema.fields)
    return tokens.mapInArrow(decode, f"{schema}, {text} string")


def word_vocabulary() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the
    text decoded from them."""
    tokens = decoded(encoded(docs.select("doc_id", "text"), path), path)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents of a table folder."""
    return token_digests(read_table(spark, folder, "documents"), word_vocabulary())
