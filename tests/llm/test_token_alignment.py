"""Groups and links of two tokenizers' tokens against plain set operations, over invented texts."""

import hashlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickpulse.llm import queries, token_alignment
from clickpulse.llm.byte_pairs import Vocabulary

TEXTS = [
    "Plain words, and 1234 numbers.",
    "déjà vu 😀 漢字かな",
    "  two spaces   and\ttabs\n\n",
    "<|endoftext|> is text here, and so is <unk> or <0x41>",
    "a▁b",
    " " * 3000 + "q",
    "unbroken" * 2000,
    "x",
]


@pytest.fixture(scope="module")
def aligner():
    vocab, model = token_alignment.default_models()
    with open(model, "rb") as f:
        return token_alignment.Aligner(replace(Vocabulary.load(vocab), special={}), f.read())


def plain_alignment(aligner, text):
    """Groups as written, and the times each pair is linked, from the cuts that both token lists share."""
    if not text:
        return 0, 0, "", {}
    ids = [aligner.encoder.encode([" " + text])[0].tolist(), aligner.pieces.encode(text)]
    tables = [aligner.a_bytes, aligner.b_bytes]
    if any(b"".join(t[i] for i in own) != (" " + text).encode() for t, own in zip(tables, ids)):
        return 0, 0, "", {}
    ends = [np.cumsum([len(t[i]) for i in own]).tolist() for t, own in zip(tables, ids)]
    after = [{end: i + 1 for i, end in enumerate(e)} for e in ends]
    groups, links, done = [], Counter(), [0, 0]
    for cut in sorted(after[0].keys() & after[1].keys()):
        to = [a[cut] for a in after]
        a, b = (own[x:y] for own, x, y in zip(ids, done, to))
        done = to
        groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
        for i, n in Counter(a).items():
            for j, m in Counter(b).items():
                links[i << 32 | j] += n * m
    return len(ids[0]), len(ids[1]), ";".join(groups), dict(links)


def test_alignment_of_texts(aligner):
    for text, (n_a, n_b, n_groups, n_links, groups, pairs, times) in zip(TEXTS, aligner.align(TEXTS)):
        assert (n_a, n_b, groups, dict(zip(pairs.tolist(), times.tolist()))) == plain_alignment(aligner, text)
        assert n_groups == (groups.count(";") + 1 if groups else 0) and n_links == times.sum()


@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), min_size=1, max_size=4))
def test_groups_lie_between_common_ends(texts):
    """Any two sets of cuts, with long stretches that share none."""
    a_ends, b_ends, spans, expected, before = [], [], [], [], 0
    for a, b in texts:
        a, b = (sorted({before + x for x in s} | {before + 61}) for s in (a, b))
        spans.append((len(a_ends), len(a_ends) + len(a), len(b_ends), len(b_ends) + len(b)))
        a_ends, b_ends, before = a_ends + a, b_ends + b, before + 61
        expected += sorted(set(a) & set(b))
    groups = token_alignment.common_groups(np.array(a_ends), np.array(b_ends), np.array(spans))
    assert [a_ends[g[1] - 1] for g in groups] == expected == [b_ends[g[3] - 1] for g in groups]
    assert groups[:, 0].tolist() == [0, *groups[:-1, 1]] and groups[:, 2].tolist() == [0, *groups[:-1, 3]]


def test_long_groups_are_counted_by_distinct_tokens(monkeypatch):
    r = np.random.default_rng(1)
    a, b = r.integers(0, 5, 40), r.integers(0, 5, 50)
    groups = np.array([[0, 30, 0, 45], [30, 40, 45, 50]])

    def links():
        group, pairs, times = token_alignment.linked_pairs(a, b, groups)
        total = Counter()
        for key, n in zip(zip(group.tolist(), pairs.tolist()), times.tolist()):
            total[key] += n
        return total

    plain = links()
    monkeypatch.setattr(token_alignment, "PLAIN_LINKS", 60)
    assert links() == plain


def test_query_counts_links_over_all_documents(spark, aligner, documents, odd_rows, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_PAIRS", 20)
    rows = odd_rows + [(100 + i, t, "a") for i, t in enumerate(TEXTS + TEXTS[:2])]
    documents(rows).write.parquet(scratch_dir + "/documents.parquet")
    plain = [(i, *plain_alignment(aligner, t or "")) for i, t, _ in rows]
    held, best = Counter(), {}
    for *_, links in plain:
        held.update(links.keys())
    for pair, n in held.items():
        best[pair >> 32] = max(n, best.get(pair >> 32, 0))
    expected = [
        (
            i, n_a, n_b, groups.count(";") + 1 if groups else 0, sum(links.values()),
            sum(n for p, n in links.items() if held[p] == best[p >> 32]), sum(n * held[p] for p, n in links.items()),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for i, n_a, n_b, groups, links in plain
    ]
    got = queries.aligned_tokens(spark, scratch_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_empty_table(spark, documents, scratch_dir):
    documents([(1, "a", "a")]).limit(0).write.parquet(scratch_dir + "/documents.parquet")
    assert queries.aligned_tokens(spark, scratch_dir).count() == 0
