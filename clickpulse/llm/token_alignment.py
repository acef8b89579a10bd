"""Align the tokens of two tokenizers, and count which tokens stand for one another across a corpus.

Both tokenizers cut the same bytes. Where both cut at once, the text falls into groups: the smallest stretches
that are whole tokens on both sides. They are found by divide and conquer. The common cut nearest to the middle
of an interval is located by bisecting the other tokenizer's cuts, and both halves go on the same way; an
interval without a common cut inside is a group. All intervals of many texts are halved together in numpy.

Tokens of one group are linked. How many documents hold a pair of linked tokens is counted over the whole
corpus. The counts then go back to chunks of documents, each chunk taking only the pairs it holds.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.byte_pairs import Encoder, Vocabulary

# Characters aligned at a time, and linked pairs of a chunk's documents; both bound the memory of a task.
CHARS_AT_ONCE = 500_000
CHUNK_PAIRS = 500_000
# Groups with more links than this are counted by distinct tokens instead of token by token.
PLAIN_LINKS = 1024

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>, chunk long"


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start .. end`` (exclusive), one range after another."""
    sizes = end - start
    return np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def common_groups(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``[group, (a_from, a_to, b_from, b_to)]``: tokens between neighbouring common ends, in order.

    ``a_ends`` and ``b_ends`` are the ascending byte offsets at which tokens end, over many texts in a row, and
    ``texts`` the token ranges of each text in the same form; both tokenizers end a token where a text ends.
    """
    waiting, done = texts, []
    while len(waiting):
        a_from, a_to, b_from, b_to = waiting.T
        middle, last = (a_from + a_to - 1) // 2, a_to - 1
        cut_a, cut_b = np.full(len(waiting), -1), np.zeros(len(waiting), np.int64)
        search, reach = np.flatnonzero((a_to - a_from > 1) & (b_to - b_from > 1)), 0
        while len(search):
            # Look at the ends within reach of the middle; of the common ones, take the nearest.
            low = np.maximum(a_from[search], middle[search] - reach)
            high = np.minimum(last[search], middle[search] + reach + 1)
            at = ranges(low, high)
            owner = np.repeat(np.arange(len(search)), high - low)
            found = np.searchsorted(b_ends, a_ends[at])
            common = np.flatnonzero(b_ends[found] == a_ends[at])
            far = np.abs(at[common] - middle[search][owner[common]])
            common = common[np.lexsort((far, owner[common]))]
            first = common[np.append(True, np.diff(owner[common]) > 0)[: len(common)]]
            cut_a[search[owner[first]]], cut_b[search[owner[first]]] = at[first], found[first]
            whole = (low == a_from[search]) & (high == last[search])
            search = search[(cut_a[search] < 0) & ~whole]
            reach = 4 * reach + 1
        split = cut_a >= 0
        done.append(waiting[~split])
        a_from, a_to, b_from, b_to, cut_a, cut_b = (x[split] for x in (a_from, a_to, b_from, b_to, cut_a + 1, cut_b + 1))
        waiting = np.column_stack([a_from, cut_a, b_from, cut_b, cut_a, a_to, cut_b, b_to]).reshape(-1, 4)
    groups = np.concatenate(done) if done else np.zeros((0, 4), np.int64)
    return groups[np.argsort(groups[:, 0])]


def linked_pairs(a_ids: np.ndarray, b_ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of all groups: group number, pair of ids (the first in the upper 32 bits) and number of times."""
    a_from, a_to, b_from, b_to = groups.T
    large = np.flatnonzero((a_to - a_from) * (b_to - b_from) > PLAIN_LINKS)
    plain = np.setdiff1d(np.arange(len(groups)), large)
    owner = np.repeat(plain, (a_to - a_from)[plain])
    a = ranges(a_from[plain], a_to[plain])
    partners = (b_to - b_from)[owner]
    parts = [(np.repeat(owner, partners), np.repeat(a_ids[a], partners) << 32 | b_ids[ranges(b_from[owner], b_to[owner])])]
    times = [np.ones(len(parts[0][0]), np.int64)]
    for g in large:
        a, a_times = np.unique(a_ids[a_from[g] : a_to[g]], return_counts=True)
        b, b_times = np.unique(b_ids[b_from[g] : b_to[g]], return_counts=True)
        parts.append((np.full(len(a) * len(b), g), (a[:, None] << 32 | b).ravel()))
        times.append((a_times[:, None] * b_times).ravel())
    return np.concatenate([g for g, _ in parts]), np.concatenate([p for _, p in parts]), np.concatenate(times)


@dataclass
class Numerals:
    """Token ids as text, each with the mark that may follow it."""

    marks: str
    texts: np.ndarray

    @classmethod
    def up_to(cls, n: int, marks: str) -> Numerals:
        return cls(marks, np.array([f"{i}{m}" for m in marks for i in range(n)], object))

    def of(self, ids: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return self.texts[ids + mark * (len(self.texts) // len(self.marks))]


class Aligner:
    """Aligns batches of texts under a byte-level BPE vocabulary (a) and a sentencepiece model (b)."""

    def __init__(self, vocab: Vocabulary, model: bytes):
        import sentencepiece

        self.encoder = Encoder(vocab)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = vocab.token_bytes
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.numerals = Numerals.up_to(max(len(self.a_bytes), len(self.b_bytes)), ",|;")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> list[tuple]:
        """``(n_a, n_b, n_groups, n_links, groups, pairs, times)`` of every text."""
        a_ids, a_counts = self.encoder.encode([" " + t for t in texts])
        encoded = self.pieces.encode(texts, num_threads=1)
        b_counts = np.array([len(e) for e in encoded], np.int64)
        b_ids = np.fromiter(chain.from_iterable(encoded), np.int64, b_counts.sum())
        ranges_of = np.column_stack([x for n in (a_counts, b_counts) for x in (np.cumsum(n) - n, np.cumsum(n))]).astype(np.int64)

        def spells(text: str, a0: int, a1: int, b0: int, b1: int) -> bool:
            own = b" " + text.encode("utf-8", "replace")
            return all(
                b"".join(map(table.__getitem__, ids.tolist())) == own
                for table, ids in ((self.a_bytes, a_ids[a0:a1]), (self.b_bytes, b_ids[b0:b1]))
            )

        kept = np.array([bool(t) and spells(t, *r) for t, r in zip(texts, ranges_of.tolist())])
        a_ids, b_ids = a_ids[ranges(*ranges_of[kept, :2].T)], b_ids[ranges(*ranges_of[kept, 2:].T)]
        a_counts, b_counts = np.where(kept, a_counts, 0), np.where(kept, b_counts, 0)
        spans = np.column_stack([x for n in (a_counts, b_counts) for x in (np.cumsum(n) - n, np.cumsum(n))]).astype(np.int64)
        groups = common_groups(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]), spans[kept])

        a_from, a_to, b_from, b_to = groups.T
        group_edges = np.searchsorted(a_from, np.append(spans[:, 0], len(a_ids)))
        owner, pairs, times = linked_pairs(a_ids, b_ids, groups)
        text_of_group = np.repeat(np.arange(len(texts)), np.diff(group_edges))
        order = np.lexsort((pairs, text_of_group[owner]))
        pairs, times = pairs[order], times[order]
        link_edges = np.searchsorted(text_of_group[owner][order], np.arange(len(texts) + 1))

        # In the written groups the first tokenizer's ids of a group stand before the second's.
        written = np.empty(len(a_ids) + len(b_ids), object)
        a_group, b_group = np.repeat(np.arange(len(groups)), a_to - a_from), np.repeat(np.arange(len(groups)), b_to - b_from)
        a_mark, b_mark = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_mark[a_to - 1], b_mark[b_to - 1] = 1, 2
        written[np.arange(len(a_ids)) + b_from[a_group]] = self.numerals.of(a_ids, a_mark)
        written[np.arange(len(b_ids)) + a_to[b_group]] = self.numerals.of(b_ids, b_mark)

        out = []
        for i, (a0, a1, b0, b1) in enumerate(spans.tolist()):
            part = slice(link_edges[i], link_edges[i + 1])
            first = np.flatnonzero(np.diff(pairs[part], prepend=-1))
            own = np.add.reduceat(times[part], first) if len(first) else times[:0]
            text = "".join(written[a0 + b0 : a1 + b1])[:-1]
            out.append((a1 - a0, b1 - b0, group_edges[i + 1] - group_edges[i], own.sum(), text, pairs[part][first], own))
        return out


def align_documents(
    docs: DataFrame, vocab_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id of every document with its groups and links between the tokens of both tokenizers.

    Special tokens in a text are plain text. The byte-level vocabulary encodes the text behind one space, which
    the sentencepiece model adds by itself. ``groups`` lists the groups as ``a1,a2|b1;a3|b2``. ``pairs`` holds
    the distinct linked ids (the first in the upper 32 bits) and ``times`` how often each is linked. ``chunk``
    numbers neighbouring rows for :func:`count_links`.

    A text that is null or empty, or that one of the tokenizers does not spell out byte for byte, has no tokens.
    Repeated rows and null ids are kept; other columns are not. An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    # Both files are public vocabularies of fixed size.
    vocab = context.broadcast(replace(Vocabulary.load(vocab_path), special={}))
    with open(model_path, "rb") as f:
        model = context.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def align(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        aligner = Aligner(vocab.value, model.value)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            part = np.cumsum(pa.compute.utf8_length(batch["text"]).to_numpy(), dtype=np.int64) // CHARS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                columns = list(zip(*aligner.align(batch["text"].slice(a, b - a).to_pylist())))
                lists = []
                for values in columns[5:]:
                    offsets = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), pa.int64())))
                held += len(lists[0].values)
                if held > CHUNK_PAIRS:
                    chunk, held = chunk + 1, len(lists[0].values)
                numbers = [pa.array(c, pa.int64()) for c in columns[:4]]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), *numbers, pa.array(columns[4]), *lists, pa.array([chunk] * (b - a), pa.int64())],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "chunk"],
                )

    return rows.mapInArrow(align, f"id long, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pair, documents, best)`` over the corpus, and the ``(chunk, pair)`` that occur.

    ``best`` tells whether no other partner of the pair's first token is linked to it in more documents.
    """
    held = aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count(F.lit(1)).alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("documents"))
    # A token has at most as many partners as the other vocabulary has tokens.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("documents") == most), held.select("chunk", "pair")


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its arrays, with ``n_best`` and ``count_sum`` of each document.

    ``count_sum`` adds up, over all links of a document, how many documents hold the linked pair; ``n_best`` is
    the number of links whose count is the highest of their first token. ``aligned`` is read several times: give a
    written table.
    """
    counts, held = pair_counts(aligned)
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "chunk")]
    rows = aligned.select("chunk", "pairs", "times", F.struct(*kept).alias("row"))
    known = held.join(counts, "pair").select(F.col("chunk").alias("of"), "pair", "documents", "best")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_best long, count_sum long"

    def total(docs, known):
        import pyarrow as pa

        known = known.sort_by("pair")
        pair, documents, best = (known[c].to_numpy() for c in ("pair", "documents", "best"))
        pairs, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(pair, pairs.flatten().to_numpy())
        edges = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))

        def per_row(values):
            sums = np.append(0, np.cumsum(values))
            return pa.array(sums[edges[1:]] - sums[edges[:-1]], pa.int64())

        if not len(pair):
            none = pa.array([0] * len(docs), pa.int64())
            return pa.table({"row": docs["row"], "n_best": none, "count_sum": none})
        return pa.table({"row": docs["row"], "n_best": per_row(times * best[at]), "count_sum": per_row(times * documents[at])})

    joined = rows.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(total, schema)
    return joined.select("row.*", "n_best", "count_sum")


def default_models() -> tuple[str, str]:
    """Paths of the byte-level vocabulary and the sentencepiece model in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
