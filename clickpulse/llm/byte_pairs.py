"""Byte-level BPE encoding and decoding by batched merge rounds in numpy.

Texts are split into words by the vocabulary's pattern. The words not seen before are encoded
together: the symbols of all of them lie in one flat array, each round finds the rank of every
neighbouring pair by binary search over the sorted pair keys, and merges the lowest-ranked pair of
every word at once. Words without a pair left to merge leave the array, so later rounds get shorter.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
# Characters encoded at a time, and distinct symbols remembered, which bound a task's memory.
CHARS_AT_ONCE = 1_000_000
SYMBOLS_KEPT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else 256 and on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Merge rules as sorted pair keys with rank and result, and the bytes of every token."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_results: np.ndarray
    byte_ids: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE vocabulary in the tokenizers library's JSON format."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        token_bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token.encode()
        byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            byte_ids[b] = ids[letter]
        results = np.array([ids[a + b] for a, b in merges], np.int64)
        return cls(keys[order], order.astype(np.int64), results[order], byte_ids, token_bytes, special)


def merge_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words`` one after another, and the number of each word's tokens."""
    symbols = vocab.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    last = len(vocab.pair_keys) - 1
    while len(symbols):
        key = np.append(symbols[:-1] << 32 | symbols[1:], -1)
        at = np.minimum(np.searchsorted(vocab.pair_keys, key), last)
        joins = (vocab.pair_keys[at] == key) & np.append(word[:-1] == word[1:], False)
        rank = np.where(joins, vocab.pair_ranks[at], NONE)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
        merge = (rank == lowest) & (lowest != NONE)
        # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
        here = np.flatnonzero(merge)
        if len(here):
            run = np.flatnonzero(np.append(True, np.diff(here) != 1))
            place = np.arange(len(here)) - np.repeat(run, np.diff(np.append(run, len(here))))
            merged = here[place % 2 == 0]
            symbols[merged] = vocab.pair_results[at[merged]]
            keep = np.ones(len(symbols), bool)
            keep[merged + 1] = False
        else:
            keep = np.ones(len(symbols), bool)
        finished = lowest == NONE
        if finished.any():
            done.append((word[finished], symbols[finished]))
        keep &= ~finished
        symbols, word = symbols[keep], word[keep]
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    word, ids = (np.concatenate(x) for x in zip(*done))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes batches of texts, remembering the words it has met up to a bound."""

    def __init__(self, vocab: Vocabulary):
        import regex

        self.vocab = vocab
        self.find = regex.compile(WORDS).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")").split if vocab.special else None
        self.forget()

    def forget(self) -> None:
        special = [[i] for i in self.vocab.special.values()]
        self.known = {("special", t): n for n, t in enumerate(self.vocab.special)}
        self.ids = np.array(sum(special, []), np.int64)
        self.counts = np.ones(len(special), np.int64)
        self.starts = np.arange(len(special))

    def words(self, text: str) -> list:
        if self.split is None or not any(t in text for t in self.vocab.special):
            return self.find(text)
        out = []
        for i, piece in enumerate(self.split(text)):
            out += [("special", piece)] if i % 2 else self.find(piece)
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the number of each text's tokens."""
        if len(self.ids) > SYMBOLS_KEPT:
            self.forget()
        words, sizes = [], []
        for t in texts:
            own = self.words(t)
            words += own
            sizes.append(len(own))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            ids, counts = merge_words([w.encode("utf-8", "replace") for w in new], self.vocab)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        counts = self.counts[at]
        ends = np.cumsum(counts)
        flat = self.ids[np.repeat(self.starts[at] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        ends = np.append(0, ends)
        edges = ends[np.append(0, np.cumsum(sizes)).astype(np.int64)]
        return flat, np.diff(edges)


def decoded_text(ids: list[int] | None, token_bytes: list[bytes]) -> str:
    """The text of token ids. Bytes that are not valid UTF-8, as after a cut inside a character, become replacement characters."""
    return b"".join(map(token_bytes.__getitem__, ids or ())).decode("utf-8", "replace")


def encode_texts(
    df: DataFrame, vocab_path: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """``df`` with the token ids of ``text_col`` in the new array column ``ids_col``.

    With ``decoded_col``, that new column holds the text that the ids decode to, as :func:`decode_ids` gives it, from
    the same pass and with the same vocabulary in memory. A null text counts as an empty one and gives an empty array.
    Columns that already have these names are replaced. The vocabulary is read on the driver, and its size bounds what
    is broadcast.
    """
    vocab = df.sparkSession.sparkContext.broadcast(Vocabulary.load(vocab_path))
    names = [ids_col] if decoded_col is None else [ids_col, decoded_col]
    df = df.withColumn(text_col, F.col(text_col).cast("string"))
    kept = [c for c in df.columns if c not in names]
    kinds = [ArrayType(IntegerType()), StringType()]
    schema = StructType([*(df.schema[c] for c in kept), *(StructField(n, k) for n, k in zip(names, kinds))])

    def encode(batches):
        import pyarrow as pa

        encoder = Encoder(vocab.value)
        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.utf8_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(lengths, dtype=np.int64) // CHARS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                flat, sizes = encoder.encode([t or "" for t in rows[text_col].to_pylist()])
                edges = np.append(0, np.cumsum(sizes))
                made = [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(flat.astype(np.int32)))]
                if decoded_col is not None:
                    texts = [decoded_text(flat[x:y].tolist(), vocab.value.token_bytes) for x, y in zip(edges, edges[1:])]
                    made.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), *made], names=[*kept, *names])

    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, vocab_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of the token ids of ``ids_col`` in the column ``text_col``; null ids give an empty text."""
    tokens = df.sparkSession.sparkContext.broadcast(Vocabulary.load(vocab_path).token_bytes)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([decoded_text(None if x is None else x.tolist(), tokens.value) for x in batch], dtype=object)

    return df.withColumn(text_col, decode(ids_col))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
