"""Corpus operators on small made-up tables with odd rows, against brute-force
versions, exact round trips and public tokenizer libraries."""

import base64
import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import bpe, chat, credentials, licences, minhash, mixing, substrings, syncmers, topk, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string, copies int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> list[str | None]:
    """Prose of random words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7))) for _ in range(500)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [" ".join(prose(rng.randint(30, 200))) for _ in range(30)]
    passage = prose(70)
    for i in range(4):
        texts.append(" ".join(prose(40 * i) + passage[i : 70 - i] + prose(30)))
    base = prose(150)
    for i in range(12):  # alike to different degrees
        changed = list(base)
        for at in rng.sample(range(150), i):
            changed[at] = "x%d" % at
        texts.append("\n".join(changed).upper() if i == 3 else " ".join(changed))
    texts += [texts[0], texts[0], texts[5] + " ", None, "", " \t\n", "one", "one", "one two three", "ha " * 300, "ha " * 301]
    return texts + ["w" * 5000, "a b c d", " ".join(prose(20_000))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None if i % 7 == 0 else "en", (None, "a", "b", "ü")[i % 4], None if t is None else len(t), "x", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_reaches_targets(docs, texts):
    rows = mixing.mix_documents(docs, weights=[3, 1, 2]).collect()
    assert len(rows) == len(texts)
    words = {i * 3: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == words
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    # Water filling by hand: share by weight, cap, share the rest again.
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            want |= {s: weight[s] * level for s in free}
            break
        want |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    assert targets == pytest.approx(want)
    for source in order:
        largest = max(r["size"] for r in rows if r.source == source)
        assert abs(taken[source] - targets[source]) <= largest / 2 + 1
    again = mixing.mix_documents(docs.repartition(7), weights=[3, 1, 2]).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_rounding_in_a_tree_keeps_totals_and_expectations(spark):
    sizes = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 50 + 1).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0]
    targets = spark.createDataFrame([("s", total, total * 0.3)], "source string, source_size long, target double")
    mixed = mixing.mix_to_targets(sizes, targets, group_rows=64).toPandas()
    assert abs((mixed["size"] * mixed["copies"]).sum() - total * 0.3) <= 25
    small = mixed[mixed["size"] <= 25]["copies"].mean()
    assert 0.25 < small < 0.35 and set(mixed["copies"]) == {0, 1}


def test_chat_examples_read_back(spark):
    # Chat turns made up for the test; some texts contain the template's own marks.
    odd = "<|done|><|turn|>assistant<|says|>\\< ok <\\ </s>"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", ""), (2, 0, "user", odd)]
    turns += [(3, None, None, "x"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"), (4, 0, odd, "role")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in chat.transcript_digests(frame).collect()}
    for conv in (1, 2, 3, 4):
        own = [t for t in turns if t[0] == conv]
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv].turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(loss), sha(loss))
    examples = chat.example_texts(chat.format_conversations(frame.where("conv_id = 1"))).orderBy("example").collect()
    assert len(examples) == 2 and examples[1].text.startswith(examples[0].text)
    assert examples[0].text[examples[0].reply_start :][: examples[0].reply_length].replace("<\\", "<") == odd
    assert chat.transcript_digests(frame.limit(0)).count() == 0


def test_repeats_match_brute_force(docs, texts, nothing):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {at for k, window in enumerate(windows) if window in seen for at in range(k, k + 50)}
        kept = [w for at, w in enumerate(words) if at not in gone]
        want[i * 3] = (len(words), len(gone), sha(" ".join(kept)))
        seen.update(windows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 500
    assert substrings.remove_repeats(nothing).count() == 0


def test_bpe_equals_the_tokenizer_library(docs, texts, nothing):
    import tiktoken

    table = bpe.rank_table()
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(table), special_tokens={})
    want = {i * 3: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.token_ids for r in bpe.encode_texts(docs, table, keep="ids").collect()} == want
    for r in bpe.encode_texts(docs, table).collect():
        ids = want[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == sha(texts[r.doc_id // 3] or "")
    assert bpe.encode_texts(nothing, table).count() == 0


def test_bpe_merges_any_piece_like_the_library():
    import tiktoken

    codec = bpe.Codec(bpe.rank_table())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(5)
    samples = ["".join(rng.choices("abcdefg \n\t\x1c\x85 é漢😀'sAB1٣!?", k=rng.randint(0, 60))) for _ in range(2000)]
    samples += ["a" * 20_000, "".join(rng.choices("abcd", k=20_000)), " " * 3000 + "x"]
    found = [b""] * len(samples)
    for i, ids in codec.encode(samples):
        found[i] += ids
    for text, ids in zip(samples, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_fingerprints_follow_edits(docs, texts, nothing):
    rows = {r.doc_id: r for r in syncmers.fingerprint_documents(docs, ranges=4).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, other = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        assert (rows[i * 3].n_chars, rows[i * 3].edited_sha256) == (len(text), sha(edited))
        assert rows[i * 3].fingerprint == syncmers.fingerprint(text)
        assert rows[i * 3].edited_fingerprint == syncmers.fingerprint(edited)
        if i < 30:
            assert rows[i * 3].near_edited > 0.4 > rows[i * 3].near_next
    shifted = syncmers.likeness(syncmers.fingerprint(texts[1]), syncmers.fingerprint("new start " + texts[1]))
    assert shifted > 0.9 and syncmers.likeness(syncmers.fingerprint(""), syncmers.fingerprint("")) == 1
    assert syncmers.fingerprint_documents(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, texts, nothing):
    sets, groups = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for i, one in sets.items():
        groups[i] = {i}
        for j in [j for j in list(groups) if j < i]:
            both = len(one & sets[j])
            if one and 100 * both >= 75 * (len(one) + len(sets[j]) - both) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for member in groups[i]:
                    groups[member] = groups[i]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), min(groups[i]), min(groups[i]) == i) for i in sets}
    assert minhash.near_duplicate_groups(nothing).count() == 0


def test_texts_apart_from_a_band_s_first_and_last_still_meet(spark):
    # A chain: each text is like its neighbours only, so no text is like all others.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 12 : i * 12 + 120])) for i in (0, 5, 1, 6, 2, 7, 3, 8, 4, 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in minhash.near_duplicate_groups(frame).collect()} == {0}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in np.round(rng.normal(size=8), 1).astype("f4")]) for i in range(300)]
    rows += [(300, None), (350, [1.0, None]), (400, [float("nan")] * 8), (450, [float("inf")] * 8), (500, [1.0] * 8), (501, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    vectors = topk.scaled_integers(frame)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.nearest(vectors.where("vec_id % 50 = 0"), vectors).collect()}
    want = set()
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        want |= {(query, n, i, -score) for n, (score, i) in enumerate(best, 1)}
    assert got == want
    assert topk.nearest(vectors.limit(0), vectors).count() == 0


def test_nearest_sends_no_copies_of_queries_through_the_driver(spark, capsys):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(200)]
    vectors = topk.scaled_integers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk.nearest(vectors.where("vec_id % 50 = 0"), vectors)
    assert len(found.collect()) == 20
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lists_merge_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 10)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.lit(1).cast("long")).alias("vector"))
    rows = topk.nearest(vectors.where("vec_id = 6"), vectors, k=4).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [13, 20, 27, 34]


def test_secrets_are_found_and_redacted(spark):
    # Credentials below are made up for the test.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    number = b"\x02\x01\x01"
    key = b"\x30" + bytes([3 + 3 * 8]) + b"\x02\x01\x00" + number * 8
    armour = f"-----BEGIN RSA PRIVATE KEY-----\n{base64.b64encode(key).decode()}\n-----END RSA PRIVATE KEY-----"
    texts = [
        "é PASSWORD = 'hunter2hunter2' x", "api-key: short", f"id AKIA{'A1' * 8} and AKIAshort", f"😀 {'0a' * 16}", f"see {token}.",
        f"a\n{armour}\nb", "eyJhIjox.eyJiIjoy.x not a token", "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY-----", None, "",
        "ſecret=abcdefghij " + "f" * 31,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r.spans for r in credentials.find_secrets(frame).orderBy("doc_id").collect()]
    start = texts[5].index("-----B")
    assert rows == [
        "assign:2:28", "", "access:3:23", "hex:2:34", f"token:4:{4 + len(token)}", f"key:{start}:{start + len(armour)}", "", "", "", "", "",
    ]
    clean = [r.text for r in credentials.redact_secrets(frame).orderBy("doc_id").collect()]
    assert clean[0] == "é [secret]' x" and clean[4] == "see [secret]." and clean[5] == "a\n[secret]\nb"
    assert clean[6:] == texts[6:]


def test_keys_are_decoded_whatever_their_kind_and_escapes():
    # Keys below are made up for the test.
    der = lambda tag, *parts: bytes([tag, len(b"".join(parts))]) + b"".join(parts)
    curve, secret = der(0x06, b"\x2b\x81\x04\x00\x0a"), der(0x04, b"\xfb\xff" * 16)
    plain = der(0x30, b"\x02\x01\x01", secret, der(0xA0, curve))
    wrapped = der(0x30, b"\x02\x01\x00", der(0x30, der(0x06, b"\x2a\x86\x48\xce\x3d\x02\x01"), curve), der(0x04, der(0x30, b"\x02\x01\x01", secret)))
    digest = der(0x30, der(0x30, der(0x06, b"\x60\x86\x48\x01\x65\x03\x04\x02\x01"), b"\x05\x00"), secret)
    for key in (plain, wrapped):
        bare = base64.b64encode(key).decode()
        armour = f"-----BEGIN PRIVATE KEY-----\n{bare[:64]}\n{bare[64:]}\n-----END PRIVATE KEY-----\n"
        for inner in (bare, bare.replace("/", "\\/"), json.dumps(armour)[1:-3], json.dumps(json.dumps(armour))[3:-6].rstrip("\\")):
            text = f'{{"private_key": "{inner}"}}'
            assert credentials.parsed_spans(text, []) == [(17, 17 + len(inner), "key")], text
    assert credentials.parsed_spans(base64.b64encode(digest).decode(), []) == []


def test_grammar_reads_clauses():
    grammar = toxicity.Grammar({"blarg": 0.95})
    assert grammar.readings("You are an idiot. He is not an idiot! She said: idiot") == ["aimed insult", "denied insult", "insult"]
    assert grammar.readings("they called him an idiot") == ["reported insult"]
    assert grammar.readings("I will kill you; never hurt them; kill the process") == ["threat", "denied threat"]
    assert grammar.readings("what a blargness") == ["insult"]
    assert grammar.score(None) == grammar.score("") == 0 and grammar.score("such trash") >= 0.7


def test_only_near_copies_count_once_among_labelled_texts(spark):
    # Texts below are made up for the test.  All of them share their only long word.
    rng = random.Random(5)
    prose = lambda: ["".join(rng.choices("abcdefgh", k=3)) for _ in range(40)]
    apart = [" ".join(["information", "blarg", *prose()]) for _ in range(8)]
    base = ["information", "zorgle", *prose()]
    copies = [" ".join([*base, f"x{i}"]) for i in range(8)]
    rows = [(i, text, 1) for i, text in enumerate(apart + copies)] + [(99, " ".join(["information", *prose()]), 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = [toxicity.learn_grammar(f, f.select("doc_id", "toxic")).stems for f in (frame, frame.orderBy(F.desc("doc_id")))]
    assert learned[0] == learned[1] and "blarg" in learned[0] and not any(stem.startswith("zorg") for stem in learned[0])


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    grammar = toxicity.landed_grammar(spark, docs, folder)
    harmless = [
        "Put the trash out on Monday.", "He is a clown at the circus.", "You should burn your calories.",
        "The medicine can hurt you if taken twice.", "Kill your darlings, said the writing coach.",
    ]
    assert [text for text in harmless if grammar.score(text) >= 0.7] == []
    assert grammar.score("You are an idiot.") >= 0.7 and grammar.score("I will kill you.") >= 0.7
    scored = toxicity.score_documents_at(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    seen = Counter((r.toxic, r.predicted) for r in scored.where("held_out").join(labels, "doc_id").collect())
    assert seen[1, 1] >= 0.7 * (seen[1, 1] + seen[1, 0])
    assert seen[0, 1] <= 0.01 * (seen[0, 1] + seen[0, 0])


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/x.txt", "prose"), (3, "a/b/c/y.txt", None),
        (4, "a/b/COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"), (5, "a/b/z.txt", "some words\nLicensed under CC BY-NC 4.0.\n"),
        (6, "d/e.txt", "licensed to drive"), (7, None, "x"), (8, "top.txt", ""), (9, "a/bc/f.txt", "prose"),
    ]
    frame = spark.createDataFrame(files, "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in licences.scan_licences(frame).collect()}
    assert got == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("GPL-3.0", "a/b"), 4: ("GPL-3.0", None), 5: ("CC-BY-NC-4.0", None),
        6: (None, None), 7: (None, None), 8: (None, None), 9: ("MIT", "a"),
    }
    assert licences.scan_licences(frame.limit(0)).count() == 0


def test_related_licences_are_told_apart():
    weights = {term: 3.0 for notices in licences.NOTICES.values() for notice in notices for term in licences._terms(notice)}
    matcher = licences.Matcher(weights | dict.fromkeys(["the", "this", "is", "under", "a"], 1.0), 9.0)
    gnu = "This work is licensed under the GNU %sGeneral Public License, version %s."
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted\nRedistributions in binary form must"
    expected = {
        gnu % ("", "2"): "GPL-2.0", gnu % ("", "3"): "GPL-3.0", gnu % ("Lesser ", "2.1"): "LGPL-2.1", gnu % ("Lesser ", "3"): "LGPL-3.0",
        gnu % ("Affero ", "3"): "AGPL-3.0", gnu % ("", "7"): None, "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0", "Released under the ISC License": "ISC",
        "Released under the Other License": None, bsd: "BSD-2-Clause", f"{bsd}\nused to endorse or promote products": "BSD-3-Clause",
        "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License": "GPL-2.0",
    }
    for whole in (False, True):
        assert {text: matcher.best(text, whole)[1] for text in expected} == expected
    for licence, notices in licences.NOTICES.items():
        assert {matcher.best(notice, True)[1] for notice in notices} == {licence}


def test_pipeline_applies_every_decision(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2]
    assert docs.where("text rlike 'token = .[0-9a-f]{40}'").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == sizes[3]
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), folder).count() == 0


def test_pipeline_stages_with_repeated_rows_and_missing_ids(spark):
    import corpus_pipeline

    stages, folder = dict(corpus_pipeline.STAGES), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one, two, three = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(1, one, "x"), (1, one, "x"), (2, two, "x"), (None, three, None), (None, three, None), (None, one, "y"), (None, None, None), (3, None, "y"), (4, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    apart = stages["near duplicates"](spark, docs, folder).collect()
    expected = [(1, one), (2, two), (None, three), (None, None), (3, None), (4, "")]
    assert Counter((r.doc_id, r.text) for r in apart) == Counter(expected)

    # With these sizes every source should reach 1.5 times its words, so all documents with words are taken.
    taken = Counter((r.doc_id, r.text, r.source) for r in stages["mixing"](spark, docs, folder).collect())
    assert set(taken) == {row for row in rows if row[1]}
    for document, times in taken.items():
        assert times % rows.count(document) == 0 and times <= 2 * rows.count(document)


def test_fingerprints_with_large_or_missing_ids(spark):
    ids = [2**60 + 3 * i for i in range(40)] + [None]
    frame = spark.createDataFrame([(i, f"text number {i} " * 20) for i in ids], "doc_id long, text string")
    rows = {r.doc_id: r for r in syncmers.fingerprint_documents(frame, ranges=7).collect()}
    assert set(rows) == set(ids)
    edited = syncmers.with_tail_of(f"text number {ids[9]} " * 20, f"text number {ids[8]} " * 20)
    assert rows[ids[9]].edited_sha256 == sha(edited)
    assert syncmers.fingerprint_documents(frame.where("doc_id is null")).count() == 1


def test_nearest_vectors_of_any_finite_size(spark):
    rows = [(0, [1.0, 0.0]), (1, [600_000.0, 1.0]), (2, [3e30, 0.0]), (3, [-3e30, 0.0]), (4, [0.5, 0.5])]
    vectors = topk.scaled_integers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk.nearest(vectors.where("vec_id = 0"), vectors).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [2, 1, 4, 3] and got[1].score == 256 * 256 * 600_000
    assert topk.nearest(vectors.where("vec_id = 2"), vectors).count() == 4


def test_pipeline_keeps_different_texts_under_one_id(spark):
    import corpus_pipeline

    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in "abc"]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (8, texts[2]), (9, texts[0])]
    docs = spark.createDataFrame([(i, text, "s", 1, 2) for i, text in rows], "doc_id long, text string, source string, _document int, _copy int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == texts
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns and {r["_copy"] for r in mixed.collect()} == {2}
