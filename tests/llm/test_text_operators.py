"""Text operators against plain versions of their rules, over small invented documents."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import (
    byte_pairs,
    components,
    hilbert_shards,
    personal_data,
    repeated_text,
    secret_ledger,
    simhash,
    source_mix,
    suffix_order,
    term_automaton,
    toxicity,
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --- secrets ---------------------------------------------------------------------------------------

SECRETS = [
    (1, 'password = "hunter22x" and token:abc', "a"),  # invented credentials
    (2, "AKIA" + "Q7" * 10 + " then " + "0123456789abcdef" * 2, "a"),
    (3, 'password = "hunter22x" and token:abc', "b"),
    (4, "é😀 API_KEY: zzzzzz", "b"),
]


def test_secret_spans_in_characters():
    assert secret_ledger.find_secrets(SECRETS[0][1]) == [("assign", 0, 21)]
    assert secret_ledger.find_secrets(SECRETS[1][1]) == [("access", 0, 24), ("hex", 30, 62)]
    assert secret_ledger.find_secrets(SECRETS[3][1]) == [("assign", 3, 18)]


def test_ledger_scans_only_new_blobs(spark, documents, odd_rows, scratch_dir):
    path = scratch_dir + "/ledger"
    first = secret_ledger.scan_new_blobs(documents(SECRETS[:2]), path)
    assert sorted((r["doc_id"], len(r["findings"])) for r in first.collect()) == [(1, 1), (2, 2)]
    later = secret_ledger.scan_new_blobs(documents(SECRETS + odd_rows), path)
    rows = later.collect()
    assert len(rows) == len(SECRETS) + len(odd_rows)
    assert {r["doc_id"] for r in rows if r["findings"]} == {1, 2, 3, 4}
    ledger = spark.read.parquet(path)
    texts = {t or "" for _, t, _ in SECRETS + odd_rows}
    assert ledger.select("blob").distinct().count() == len(texts)
    before = ledger.count()
    secret_ledger.scan_new_blobs(documents(SECRETS), path).count()
    assert spark.read.parquet(path).count() == before
    secret_ledger.scan_new_blobs(documents(SECRETS), path, rules="next").count()
    assert spark.read.parquet(path).where("rules = 'next'").count() == 3


def test_redaction(documents, scratch_dir):
    scanned = secret_ledger.scan_new_blobs(documents(SECRETS), scratch_dir + "/ledger")
    masked = scanned.select("doc_id", secret_ledger.redacted(scanned["text"], scanned["findings"]).alias("t"))
    assert {r["doc_id"]: r["t"] for r in masked.collect()}[2] == "[secret] then [secret]"


# An invented key body: no real key has these lines.
KEY_BODY = ["MIIEmade" + "Up0+/xYz" * 7, "Qq7/" * 16, "notAKey9" * 8, "abcd", "Zz0="]


@pytest.mark.parametrize("ended", [True, False])
@pytest.mark.parametrize("kind", ["", "RSA ", "OPENSSH "])
@pytest.mark.parametrize("gap", ["\n", "\r\n", "\\n", '\\n" +\n  "'])
def test_private_keys_are_masked_whole(ended, kind, gap):
    body = [line for line in KEY_BODY if line != "abcd" or gap in ("\n", "\r\n")]
    end = [f"-----END {kind}PRIVATE KEY-----"] if ended else []
    key = gap.join([f"-----BEGIN {kind}PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *body, *end])
    text = f"é before {key}\nwords after it, {key}\n\nThanks"
    spans = [(a, b) for k, a, b in secret_ledger.find_secrets(text) if k == "private_key"]
    assert [text[a:b] for a, b in spans] == [key, key]


def test_a_mentioned_key_line_takes_no_words_along():
    line = "-----BEGIN PRIVATE KEY-----"
    text = f"Files with {line} in them, or {line}\nat the top of a page."
    assert [text[a:b] for _, a, b in secret_ledger.find_secrets(text)] == [line, line]


def test_no_part_of_a_private_key_is_left(documents, scratch_dir):
    key = "\n".join(["-----BEGIN PRIVATE KEY-----", *KEY_BODY, "-----END PRIVATE KEY-----"])
    scanned = secret_ledger.scan_new_blobs(documents([(1, f"one {key} two", "a")]), scratch_dir + "/ledger")
    (row,) = scanned.select(secret_ledger.redacted(scanned["text"], scanned["findings"]).alias("t")).collect()
    assert row["t"] == "one [secret] two"


# --- personal data ---------------------------------------------------------------------------------


def test_personal_data(documents, odd_rows):
    text = "é call +1 (555) 010-4477. card 4111-1111-1111-1111, not 4111-1111-1111-1112; a.b@example.org 192.0.2.7 999.1.1.1 GB82 WEST 1234 5698 7654 32"
    rows = personal_data.find_personal_data(documents([(100, text, "a"), *odd_rows])).collect()
    assert len(rows) == len(odd_rows) + 1
    found = {r["doc_id"]: r["personal_data"] for r in rows}
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in found[100]]
    assert spans == [
        ("email", "a.b@example.org"),
        ("ip", "192.0.2.7"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (555) 010-4477"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    scores = {s["kind"]: s["score"] for s in found[100]}
    assert scores["card"] > personal_data.BASE_SCORE["card"]
    assert not any(found[i] for i in found if i != 100)


def test_ibans_end_where_their_country_says(documents):
    # Published example numbers, not real accounts.
    ibans = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947", "MT84MALT011000012345MTLCAST001S", "FR14 2004 1010 0505 0001 3M02 606"]
    text = "é " + " ".join(f"{iban} {after}" for iban in ibans for after in ("BIC: X", "Please pay", "7 days", "DE"))
    (row,) = personal_data.find_personal_data(documents([(1, text, "a")])).collect()
    found = [text[s["start"] : s["end"]] for s in row["personal_data"] if s["kind"] == "iban"]
    assert found == [iban for iban in ibans for _ in range(4)]


def test_many_spans_keep_their_places(documents):
    text = "é x@y.zz" * 700
    (row,) = personal_data.find_personal_data(documents([(1, text, "a")])).collect()
    want = [m.span() for m in re.finditer(personal_data.PATTERNS["email"].replace("++", "+").replace(r"\G|", ""), text)]
    assert [(s["start"], s["end"]) for s in row["personal_data"]] == want


# --- tokens ----------------------------------------------------------------------------------------


def test_tokens_match_the_reference_encoder(documents, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(2)
    letters = ["a", "b", "é", "😀", "漢", " ", "  ", "\n", "'s", "'", "1", "23", "<|endoftext|>", "the", " ", "\x1c", "　", "!"]
    made = [(1000 + i, "".join(r.choices(letters, k=r.randint(0, 40))), "a") for i in range(400)]
    made.append((2000, "a" * 5000 + "ab" * 3000, "a"))
    df = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(made + odd_rows), path), path)
    reference = Tokenizer.from_file(path)
    for row in df.collect():
        text = row["text"] or ""
        assert row["ids"] == reference.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text
    together = byte_pairs.encode_texts(documents(made + odd_rows), path, decoded_col="decoded")
    assert sorted(map(tuple, together.collect()), key=str) == sorted(map(tuple, df.select(*together.columns).collect()), key=str)


# --- near copies -----------------------------------------------------------------------------------


def component_names(prints, linked):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if linked(prints[i], prints[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if x in (a, b) else x for x in root]
    return root


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("bucket_rows", [2, 256])
def test_links_join_all_close_fingerprints(spark, distance, bucket_rows):
    r = random.Random(distance)
    centres = [r.getrandbits(64) for _ in range(12)]
    prints = {0}
    for _ in range(250):
        x = r.choice(centres)
        for _ in range(r.randint(0, 4)):
            x ^= 1 << r.randrange(64)
        prints.add(x)
    prints = sorted(int(np.uint64(x).view(np.int64)) for x in prints)
    links = simhash.near_links(spark.createDataFrame([(x,) for x in prints], "fingerprint long"), distance, bucket_rows=bucket_rows)
    got = {x["node"]: x["component"] for x in components.connected_components(links).collect()}
    want = component_names(prints, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= distance)
    assert [got.get(p, p) for p in prints] == [prints[i] for i in want]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (9, 9)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_near_copies_of_odd_rows(documents, odd_rows):
    groups = simhash.near_duplicate_groups(documents(odd_rows)).collect()
    assert len(groups) == len(odd_rows)
    assert {r["component_id"] for r in groups if r["fingerprint"] == 0} == {3}
    kept = simhash.one_of_each_group(documents(odd_rows))
    assert kept.columns == documents(odd_rows).columns
    assert kept.count() == len({r["fingerprint"] for r in groups})


# --- repeated text ---------------------------------------------------------------------------------


def test_deep_shallow_order():
    r = random.Random(3)
    for _ in range(200):
        base = [bytes(r.choices(b"ab", k=60)) for _ in range(3)]
        strings = [r.choice(base)[: r.randint(0, 60)] + bytes(r.choices(b"abc", k=r.randint(0, 5))) for _ in range(r.randint(1, 40))]
        order, shares = suffix_order.sort_strings(strings)
        ordered = [strings[i] for i in order]
        assert ordered == sorted(strings)
        assert shares == [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(ordered, ordered[1:])]


@pytest.mark.parametrize("group_runs", [2, 20_000])
def test_repeated_bytes_are_removed(documents, odd_rows, monkeypatch, group_runs):
    monkeypatch.setattr(repeated_text, "GROUP_RUNS", group_runs)
    r, window = random.Random(4), repeated_text.WINDOW
    vocabulary = ["".join(r.choices("abcdefgh é", k=r.randint(2, 9))) for _ in range(300)]
    passages = [" ".join(r.choices(vocabulary, k=150)) for _ in range(4)]
    made = []
    for i in range(60):
        text = " ".join(r.choices(vocabulary, k=r.randint(0, 60)))
        for _ in range(r.randint(0, 2)):
            p = r.choice(passages)
            text += p[r.randint(0, 300) :][: r.randint(300, 900)] + " ".join(r.choices(vocabulary, k=r.randint(0, 40)))
        made.append((100 + i, text, "a"))
    rows = made + [x for x in odd_rows if len(x[1] or "") < 1000] + [(900, "z" * 900, "a")]
    data = [(t or "").encode() for _, t, _ in rows]
    seen = collections.Counter(d[p : p + window] for d in data for p in range(len(d) - window + 1))
    want = []
    for (i, _, _), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - window + 1):
            if seen[d[p : p + window]] > 1:
                gone[p : p + window] = True
        want.append((i, bytes(b for b, g in zip(d, gone) if not g)))
    got = [(x["id"], bytes(x["kept"])) for x in repeated_text.remove_repeats(documents(rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


# --- source mix ------------------------------------------------------------------------------------


def test_mix_meets_its_targets(documents, odd_rows):
    r = random.Random(6)
    rows = [(i, " ".join(["w"] * r.randint(0, 400)), r.choice("aaaaabbc")) for i in range(300)]
    rows += [x for x in odd_rows if len(x[1] or "") < 1000]
    laid, ranges = source_mix.mix_ranges(documents(rows))
    sizes = collections.Counter()
    for _, t, s in rows:
        sizes[s] += len(words(t))
    sources = {x["source_no"]: x for x in laid.collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert laid.count() == len(rows)
    taken, most = collections.Counter(), collections.Counter()
    for x in ranges.collect():
        taken[x["source_no"]] += x["word_to"] - x["word_from"]
        most[x["source_no"], x["start"], x["word_from"]] += 1
    for no, x in sources.items():
        assert x["source_size"] == sizes[names[no]]
        assert abs(taken[no] - x["target"]) <= 1
        assert x["target"] <= 3 * x["source_size"]
    assert sum(x["target"] for x in sources.values()) == pytest.approx(sum(sizes.values()))
    assert max(most.values()) <= 3


def test_mixed_documents_keep_their_columns(documents, odd_rows):
    df = documents(odd_rows)
    mixed = source_mix.mixed_documents(df)
    assert mixed.columns == df.columns
    total = sum(len(words(t)) for _, t, _ in odd_rows)
    assert abs(sum(len(words(x["text"])) for x in mixed.collect()) - total) <= 4


# --- shards ----------------------------------------------------------------------------------------


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    index = hilbert_shards.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even(spark, documents, odd_rows, scratch_dir):
    rows = [(100 + i, "x" * (i % 90), "hot" if i % 3 else f"s{i % 7}") for i in range(500)] + odd_rows
    placed = hilbert_shards.curve_shards(documents(rows), 8).collect()
    slots = collections.defaultdict(list)
    for x in placed:
        slots[x["shard"]].append(x["slot"])
    assert len(placed) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    unique = documents(rows[:500])
    hilbert_shards.write_shards(unique, hilbert_shards.curve_shards(unique, 4), scratch_dir + "/shards")
    assert spark.read.parquet(scratch_dir + "/shards").groupBy("shard").count().count() == 4


# --- toxicity --------------------------------------------------------------------------------------


def test_automaton_finds_misspellings():
    find = term_automaton.TermAutomaton({"idiot": 5.0, "scum": 4.0, "gramb*": 2.0}).find
    assert {w: find(w).edits for w in ("idiot", "idiott", "idot", "idaot", "scum", "gramblish")} == {
        "idiot": 0, "idiott": 1, "idot": 1, "idaot": 1, "scum": 0, "gramblish": 0,
    }
    assert not any(map(find, ("scumm", "idi", "idaaot", "gram", "")))


def test_automaton_finds_every_single_edit():
    terms = {"stupid": 5.0, "idiot": 4.0, "scum": 3.0, "idiom": 0.0}
    find = term_automaton.TermAutomaton(terms).find
    for term in ("stupid", "idiot"):
        cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
        edited = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in "aiz1*" for k in (0, 1)}
        assert {w for w in edited - {term} if not find(w) or find(w).edits != 1} == set()
    assert find("idiom") == ("idiom", 0.0, 0)
    assert not any(map(find, ("supd", "cum", "idioms", "diotx")))


def test_toxicity_is_learned_and_quotes_count_apart(spark, documents, odd_rows):
    r = random.Random(8)
    plain = ["lamp", "river", "stone", "green", "walk", "paper", "cloud", "seven", "table", "music"]
    rows = []
    for i in range(400):
        text = r.choices(plain, k=30)
        if i % 4 == 0:
            text[r.randrange(30)] = r.choice(["blockhead", "dunderpate"])  # invented stand-ins for abuse
        rows.append((100 + i, " ".join(text), "a"))
    labels = spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = documents(rows + odd_rows)
    model = toxicity.learn_toxicity(docs, labels)
    assert set(model.terms) == {"blockhead", "dunderpate"}
    scored = docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()
    assert len(scored) == len(rows) + len(odd_rows)
    for x in scored:
        assert (x["score"] >= 0.5) == ((x["doc_id"] or 0) >= 100 and x["doc_id"] % 4 == 0)
    cases = [(1, "you are a blockhed stone", ""), (2, 'she said "blockhead" was the word used', "")]
    direct, quoted = (
        x["score"] for x in documents(cases).select(toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()
    )
    find = toxicity._finder(model.terms)
    assert toxicity.features(cases[1][1], find)[0] < toxicity.features("you blockhead", find)[0]
    assert quoted < 0.5 and direct >= quoted


def test_misspelled_terms_count_and_ordinary_words_do_not(spark, documents):
    r = random.Random(9)
    plain = ["lamp", "river", "stone", "green", "walk", "paper", "cloud", "seven", "table", "music"]
    rows = []
    for i in range(400):
        text = r.choices(plain, k=30)
        if i % 4 == 0:
            text[r.randrange(30)] = "glorp"  # an invented stand-in for abuse
        elif i % 4 == 1:
            text[r.randrange(30)] = "florp"  # an invented ordinary word, one edit away
        rows.append((i, " ".join(text), "a"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents(rows), labels)
    cases = ["glorp", "gorp", "lorp", "gl0rp", "gl*rp", "glo-rp", "florp", "river-stone"]
    texts = documents([(i, f"river stone {w} walk", "a") for i, w in enumerate(cases)])
    scores = texts.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()
    assert {cases[x["doc_id"]] for x in scores if x["score"] < 0.5} == {"florp", "river-stone"}


def test_rare_terms_are_learned_from_many_labels(spark):
    # Invented stand-ins for abuse: a common one, and one in 12 of 1,000 toxic documents.
    toxic = [("blockhead " if i >= 12 else "dunderpate ") + f"stone river w{i % 7}" for i in range(1000)]
    clean = [f"stone river cloud w{i % 7}" for i in range(3000)] + ["stone seldom"] * 6
    rows = [(t, 1) for t in toxic] + [(t, 0) for t in clean] + [("stone seldom", 1)] * 4
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(terms) == {"blockhead", "dunderpate"}


# --- empty tables ----------------------------------------------------------------------------------


def test_empty_tables(spark, documents, scratch_dir):
    empty = documents([(1, "x", "a")]).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        secret_ledger.scan_new_blobs(empty, scratch_dir + "/ledger"),
        personal_data.find_personal_data(empty),
        byte_pairs.decode_ids(byte_pairs.encode_texts(empty, path), path),
        simhash.near_duplicate_groups(empty),
        simhash.one_of_each_group(empty),
        repeated_text.remove_repeats(empty),
        source_mix.mixed_documents(empty),
        hilbert_shards.curve_shards(empty, 4),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    model = toxicity.learn_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert empty.select(toxicity.toxicity_score(model, F.col("text"))).count() == 0


