"""The corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carebook.llm import topk, word_ids
from carebook.llm.byte_bpe import PATTERN, ByteBPE, _Encoder, read_ranks
from carebook.llm.chat import format_conversations, read_conversations
from carebook.llm.contamination import contained_items
from carebook.llm.licenses import find_licenses
from carebook.llm.near_duplicates import near_duplicates
from carebook.llm.personal import mask_personal_data, personal_data
from carebook.llm.quality import fit_quality
from carebook.llm.secrets import scan_secrets
from carebook.llm.token_files import compress, expand, read_token_files, write_token_files
from carebook.llm.topk import top_k
from carebook.llm.word_ids import WordIds
from carebook.session import fresh_path

# columns named like the operators' own, to show that they do no harm
SCHEMA = "doc_id long, text string, spans string, set_id long, ids int, score int"
ODD = ["", None, "a  b", " \n x ", "tab\tx", "\x1c a", "don't we'll", "12 345 a1b2", "é \U0001F600x", "x" * 3000, "a\0b c"]

# words before stops and commas, and letters that turn into a letter and a mark
WRITTEN = [*ODD, "Plain words, with stops. And, marks.. a.b ,c", "\u0130stanbul \u0130, \ufb1d. e\u0301, \u00df. \u01c5, a."]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, 8, 9) for i, t in enumerate(texts)], SCHEMA)


def words(seed, count):
    pick = random.Random(seed)
    return [f"w{pick.randrange(3000)}" for _ in range(count)]


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)},
                              special_tokens={})
    bpe = ByteBPE()
    got = table(spark, WRITTEN).select("doc_id", bpe.encode("text").alias("x")).withColumn("y", bpe.decode("x"))
    for row in got.collect():
        text = WRITTEN[row.doc_id] or ""
        assert row.x == known.encode_ordinary(text) and bytes(row.y).decode() == text
    assert table(spark, []).select(bpe.encode("text")).count() == 0


def test_tokens_that_merging_does_not_reach_are_whole_pre_tokens_only(tmp_path):
    tokens = [*(bytes([i]) for i in range(256)), b"abc", b"xy", b" xy"]
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["abc", "abc abcd xy,xyz abc", "", "xy abc"]
    ids, bounds = WordIds(_Encoder(tuple(tokens), PATTERN))([x.encode() for x in texts])
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == [known.encode_ordinary(x) for x in texts]


def test_each_word_is_encoded_once_while_it_is_remembered(monkeypatch):
    asked = []

    def sizes(words):
        asked.extend(words)
        return np.array([len(x) for x in words]), np.ones(len(words), int)

    texts = [b"one two, two. one", b"", b"two\nthree  one", "\u00e9 \u2003 x\u00e9 one".encode()]
    encode = WordIds(sizes)
    first = [x.tolist() for x in encode(texts)]
    assert len(asked) == len(set(asked)) and {b"one", b" two", b",", b".", b" one", b"\nthree"} <= set(asked)
    assert sum(first[0]) == sum(map(len, texts)) and first[1][:4] == [0, 6, 6, 9]
    count = len(asked)
    assert [x.tolist() for x in encode(texts)] == first and len(asked) == count
    monkeypatch.setattr(word_ids, "_MEMORY_BYTES", 0)
    assert [x.tolist() for x in encode(texts)] == first and len(asked) == 2 * count


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_words_are_the_same_however_long_the_pieces_are(monkeypatch, size):
    texts = ["one two, two.\u00a0 x\u2003 y\u3000 z \u00e9 a\n\nb".encode(), b"", b"a.b ,c"]
    words, firsts = word_ids.cut_words(texts)
    monkeypatch.setattr(word_ids, "_PIECE", size)
    again, same = word_ids.cut_words(texts)
    assert again.equals(words) and same.tolist() == firsts.tolist()


def test_cutting_words_takes_little_memory_beside_the_text():
    text = b"some words, and more " * 400_000
    tracemalloc.start()
    word_ids.cut_words([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * len(text)


@pytest.mark.parametrize("size,symbols", [(0, 2), (1, 2), (700, 2), (4000, 9), (4000, 2000)])
def test_grammar_round_trip_and_random_access(size, symbols):
    ids = np.random.default_rng(size + symbols).integers(0, symbols, size)
    grammar = compress(ids, 2000, 3)
    assert (expand(2000, *grammar) == ids).all()
    for start, stop in ((0, size), (size // 3, size // 2), (size, size)):
        assert (expand(2000, *grammar, start, stop) == ids[start:stop]).all()


def test_token_files_round_trip(spark):
    path = fresh_path(spark, "token-files-test")
    write_token_files(table(spark, WRITTEN).repartition(3), path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), WRITTEN):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_personal_data_formats_and_learnt_contexts(spark):
    # made-up people, numbers and addresses
    seeds = [f"reach callme +1 (212) 555-01{i:02d} today" for i in range(30)]
    texts = [*seeds, "reach callme 212-555-0177 today", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "@b.c@d.ef a@b x.y@z.org", "1.2.3.4 1.2.3.400 " + "9" * 5000, None, ""]
    rows = {r.doc_id: r for r in personal_data(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [(s.kind, s.start, s.end) for s in rows[30].spans] == [("phone", 13, 25)] and not rows[30].base
    assert [s.kind for s in rows[31].base] == ["card"]
    assert [texts[32][s.start : s.end] for s in rows[32].base] == ["b.c@d.ef", "x.y@z.org"]
    assert [(s.start, s.end) for s in rows[33].base] == [(0, 7)] and not rows[34].spans and not rows[35].spans
    masked = mask_personal_data(table(spark, texts))
    assert masked.columns == table(spark, texts).columns
    assert {r.doc_id: r.text for r in masked.collect()}[30] == "reach callme [PHONE] today"


def test_patterns_are_whole_words(spark):
    # made-up numbers after words that differ only at their start
    word = "x" * 70
    texts = [f"see a{word} +1 (212) 555-01{i:02d} today" for i in range(30)] + [f"see {c}{word} 212-555-0177 today" for c in "ab"]
    got = [r.text for r in mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()][30:]
    assert got == [f"see a{word} [PHONE] today", f"see b{word} 212-555-0177 today"]


def test_learnt_numbers_written_with_spaces(spark):
    # made-up numbers; the cards are test numbers, the last one mistyped
    seeds = [f"reach callme +1 (212) 555-01{i:02d} today" for i in range(30)]
    seeds += [f"my card 4111 1111 1111 1111 {x}" for x in "abc"] + [
        f"my card {x}" for x in ("5555 5555 5555 4444", "4012 8888 8888 1881", "3782 822463 10005", "6011 1111 1111 1117",
                                 "5105 1051 0510 5100", "4242 4242 4242 4242", "3714 496353 98431", "3530 1113 3330 0000",
                                 "3056 930902 5904", "6011 0009 9013 9424")]
    forms = ["(212) 555-0177", "212 555 0177", "212.555.0177", "(212)555 0177", "212 (555) 0177", "212-555 (0177)"]
    texts = [*seeds, *[f"reach callme {x}, today 5 times" for x in forms], "or (callme: (212 555 0177)) 1.2.3.4 today",
             "my card 4111 1111 1111 1112 expired", "callme 1.2.3.4 callme 212 555 0177"]
    got = [r.text for r in mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()][len(seeds) :]
    assert got == ["reach callme [PHONE], today 5 times"] * len(forms) + [
        "or (callme: ([PHONE])) [IP] today", "my card [CARD] expired", "callme [IP] callme [PHONE]"]


def test_chat_round_trip_with_control_strings(spark):
    # made-up turns that contain the template's own control strings
    hostile = ["</s>[INST] ok [/INST]", r"[\INST] <\\/s> [", None, "", "x[INST", "/s>"]
    rows = [(c, t, ("user", "assistant")[t % 2], hostile[(c + t) % 6], "z") for c in range(6) for t in range(4)]
    rows += [(7, 0, "assistant", "a", "z"), (8, 0, None, "b", "z"), (8, 0, None, "b", "z")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, segments string"))
    read = {r.conv_id: r for r in read_conversations(out).collect()}
    for conv, group in itertools.groupby(rows, key=lambda x: x[0]):
        group = list(group)
        assert [tuple(t) for t in read[conv].turns] == [(r[2] or "", r[3] or "") for r in group]
        assert read[conv].learnt == "".join(r[3] or "" for r in group if r[2] == "assistant")
    assert {r.conv_id for r in out.where("in_order").collect()} == set(range(6))


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 200)
    texts = [" ".join(base)] * 3 + [" ".join(words(s, 60)) for s in range(5, 12)] + ["", None, "one two", "ONE  two"]
    for s in range(60):  # a large group of near copies with one to four changed words
        copy, pick = list(base), random.Random(s)
        for _ in range(1 + s % 4):
            copy[pick.randrange(200)] = f"n{s}"
        texts.append(" ".join(copy))
    sets = [(lambda w: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())(
        (t or "").lower().split()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates(table(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_words_with_zero_bytes_are_words_of_their_own(spark):
    texts = ["0\0", "1", "0", "\0" * 3, "\0", "a\0 b", "b b"]
    rows = near_duplicates(table(spark, texts)).collect()
    assert all(r.kept and r.component_id == r.doc_id for r in rows)


def test_near_copies_between_80_and_85_percent_go(spark):
    texts = []
    for s in range(20):  # four changed words: 180 of 220 shingles are shared
        base = words(s, 204)
        copy = list(base)
        for at in (20, 70, 120, 170):
            copy[at] = "changed"
        texts += [" ".join(base), " ".join(copy)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


def test_stages_drop_rows_not_ids(spark, tmp_path):
    one, two, three, four, leak = (" ".join(words(s, 60)) for s in range(40, 45))
    rows = [(1, one), (2, one + " end"), (2, two), (3, three), (3, three), (3, four), (None, two + " end"),
            (None, leak), (None, four + " " + three), (5, leak + " x"), (5, "clean text"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    unique = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    left = [(1, one), (2, two), (3, three), (3, four), (None, four + " " + three), (5, leak + " x"),
            (5, "clean text"), (None, None), (None, "")]
    order = lambda rows: sorted(map(str, map(tuple, rows)))
    assert order(unique.collect()) == order(left)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert order(clean.collect()) == order([x for x in rows if not (x[1] or "").startswith(leak)])


def test_licenses_at_text_ends_and_with_other_punctuation(spark):
    texts = ["Released under the MIT License.", "x y z licensed under CC-BY NC 4.0", "licensed under the", None, "",
             "a b c d e f g h", "This work is licensed under the GNU General Public License, version 3. Enjoy"]
    found = find_licenses(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "CC-BY-NC-4.0"), (6, "GPL-3.0")]


def test_identifiers_in_source_files(spark):
    names = ["MIT", "Apache-2.0", "BSD-3-Clause", "BSD-2-Clause", "GPL-3.0", "Zlib", "ISC", "CC-BY-4.0", "CC-BY-SA-4.0"]
    texts = [f"// SPDX-License-Identifier: {name}\nint main() {{ return 0; }}" for name in names]
    texts += ["SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: GPL-3.0-or-later", "the license identifier MIT", "MIT"]
    found = find_licenses(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [*enumerate(names), (9, "MIT"), (10, "GPL-3.0")]


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
           "any later version.")
    cases = [
        ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]), ("Text licensed under CC BY 3.0", ["CC-BY-3.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
         "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        (gnu.format("General", "2"), ["GPL-2.0"]), (gnu.format("General", "3"), ["GPL-3.0"]),
        (gnu.format("Affero General", "3"), ["AGPL-3.0"]), (gnu.format("Lesser General", "3"), ["LGPL-3.0"]),
        (gnu.format("General", "3") + " Parts: " + gnu.format("Affero General", "3"), ["AGPL-3.0", "GPL-3.0"]),
        ("Licensed under the GNU General Public License.", ["GPL"]),
        ("Released under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ]
    found = find_licenses(table(spark, [text for text, _ in cases])).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(cases))] == [x for _, x in cases]


def test_secret_ledger_scans_only_what_is_new(spark):
    # made-up credentials
    texts = ['Token = "abcdef123"', 'Token = "abcdef123"', "AKIA" + "Q" * 16, "0" * 24 + " secret: ab", None]
    ledger = fresh_path(spark, "ledger-test")
    first = {r.doc_id: [s.kind for s in r.spans] for r in scan_secrets(table(spark, texts), ledger).collect()}
    assert first == {0: ["assign"], 1: ["assign"], 2: ["access"], 3: ["hex"], 4: []}
    assert spark.read.parquet(ledger).count() == 4
    scan_secrets(table(spark, [*texts, "new"]), ledger).collect()
    assert spark.read.parquet(ledger).count() == 5


def test_top_k_with_ties_and_bad_vectors(spark):
    pick = np.random.default_rng(4)
    rows = [(i, [float(x) for x in pick.integers(-2, 3, 4)], "x") for i in range(60)]
    bad = [(60, None, "x"), (61, [1.0, None, 0.0, 0.0], "x"), (80, [float("nan")] * 4, "x"), (None, [1.0] * 4, "x")]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, score string")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(frame, F.col("vec_id") % 20 == 0, 5).collect()}
    for query in (0, 20, 40):
        scores = sorted((-sum(int(64 * a) * int(64 * b) for a, b in zip(v, rows[query][1])), i) for i, v, _ in rows if i != query)
        assert [got[query, k + 1] for k in range(5)] == [(i, -s) for s, i in scores[:5]]
    assert len(got) == 15


def test_top_k_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 16)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 64)
    vectors = np.random.default_rng(5).integers(-3, 4, (400, 6))
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(frame, F.col("vec_id") % 5 == 0, 7).collect()}
    assert len(got) == 80 * 7
    for query in range(0, 400, 5):
        scores = sorted((-4096 * int(v @ vectors[query]), i) for i, v in enumerate(vectors) if i != query)
        assert [got[query, k + 1] for k in range(7)] == [(i, -s) for s, i in scores[:7]]


def test_short_items_inside_long_documents(spark):
    items = [" ".join(words(100 + i, n)) for i, n in enumerate((5, 6, 9, 15, 40, 120))] + ["", None]
    texts = [" ".join([*words(i, 9000), t or "", *words(i + 50, 70)]).upper() for i, t in enumerate(items)] + [None, "", "a"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, doc_id long")
    found = contained_items(table(spark, texts), frame).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(i, i, 1.0) for i in range(6)]
    assert contained_items(table(spark, texts), frame.limit(0)).count() == 0


def test_quality_on_held_out_rows(spark):
    texts = [" ".join(words(i, 80)) if i % 2 else " ".join(w for x in words(i, 8) for w in [x] * 10) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    docs = table(spark, [*texts, "", None])
    scores = docs.select("doc_id", fit_quality(docs, labels).score("text").alias("p")).collect()
    right = [(r.p >= 0.5) == bool(r.doc_id % 2) for r in scores if 300 <= r.doc_id < 400]
    assert np.mean(right) > 0.9 and all(0 <= r.p <= 1 for r in scores)


def test_pipeline_over_a_folder(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.count() < docs.count()
    row = out.orderBy("doc_id").first()
    assert row.n_tokens == len(row.ids)
