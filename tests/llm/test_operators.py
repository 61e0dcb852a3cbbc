"""Corpus operators against brute force, exact round trips and odd rows."""

import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import (decontamination, lattice_model, license_rules, main_text, packing, quality_classifier,
                           rule_ledger, similarity_join, token_rollups, warc_archives)
from gaugeline.session import materialize, new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, hit int, m int"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(["river", "stone", "Été", "the", "of", "gauge,", "level", "rain.", "it's", "x"]) + str(pick.randrange(40)) * (pick.random() < .7)
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(300, 1)
    edited = base.split(" ")
    edited[150] = "changed"
    return [None, "", " \n\t ", "one", "one", "a b c d", base, base.upper(), " ".join(edited), base, prose(60, 2),
            prose(30_000, 3), "same words again " * 40, "x" * 5000, "line one here\n" * 9 + prose(60, 4)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts, a repeated row, a row without id and columns whose names clash."""
    rows = [(i, t, "en", None, None, "other", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, texts[6], None, None, None, None, None, None)], DOCS).repartition(3).cache()


def shingles(text, width=5, words=WORD):
    w = words.findall((text or "").encode().lower().decode())  # A-Z only
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_similarity_classes_equal_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = similarity_join.similarity_classes(docs).collect()
    assert len(got) == len(texts) + 2
    assert {tuple(r) for r in got if r.doc_id is not None} == {(i, len(s), label[i]) for i, s in enumerate(sets)}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_large_group_is_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CHUNK_SHINGLES", 2000)
    words = prose(200, 5).split(" ")
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(40)]
    got = similarity_join.similarity_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_packing_keeps_every_token_in_order(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack_sequences(docs, tokenizer_file()).collect()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for i, text in enumerate(texts):
        if i != 6:  # stands twice
            own = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
            want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            assert np.frombuffer(own, "<u4").tolist() == want


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (7, 5, 6, 3, 5)] == [(0, 0), (1, 0), (2, 0), (2, 6), (1, 5)]


def test_ledger_equals_brute_force(docs, texts):
    def measure(text):
        w = WORD.findall(text or "")
        windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    ledger = rule_ledger.rule_ledger(docs)
    for r in ledger.collect():
        text = texts[6 if r.doc_id is None else r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(text)
    kept = rule_ledger.keep_passing(docs, "standard-1")
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(rule_ledger.passes("standard-1")).count()
    cost = {r["rule"]: r.failed for r in rule_ledger.ablations(ledger, "standard-1").collect()}
    assert cost["few_words"] == ledger.where("n_words < 50").count()


def test_repeated_words_of_a_long_text(spark):
    rnd = random.Random(5)
    w = [f"w{rnd.randrange(400)}" for _ in range(200_000)]
    windows = Counter(zip(w, w[1:], w[2:]))
    again = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
    row = rule_ledger.rule_ledger(spark.createDataFrame([(1, " ".join(w))], "doc_id int, text string")).first()
    assert row.n_repeat_words == len(again)


def test_contained_items_are_found_and_others_not(spark, docs, texts):
    words = texts[11].split(" ")
    damaged = words[500:540]
    damaged[20] = "other"
    items = spark.createDataFrame(
        [(1, " ".join(words[100:120])), (2, " ".join(damaged)), (3, prose(40, 9)), (4, None), (5, ""), (6, "one")], "item_id int, text string")
    found = decontamination.contained_items(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(11, 1), (11, 2), (3, 6), (4, 6)}
    left = decontamination.without_items(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 3


def test_block_always_lies_in_what_edits_leave():
    for n in range(1, 120):
        length = decontamination.block_length(n, 75)
        for gaps in range(n * 25 // 100 // 4 + 1):
            assert 2 * length - 1 <= max(1, -(-(n - max(4 * gaps, 0 if gaps else n // 4)) // (gaps + 1)))


def test_classifier_on_held_out_documents(spark):
    # Made up for the test: bad documents hold one of two invented insults or many marks.
    rows = [(i, prose(80, i) + [" ", " grumblehead", " ### ### ### ###", " snoutface "][i % 4 * (i % 3 > 0)], "en", "s", 400) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([(i, int(i % 4 * (i % 3 > 0) == 0)) for i in range(600)], "doc_id bigint, good int")
    model = quality_classifier.fit(docs, labels, "good = 1")
    right = sum((r.score > 0.5) == (r.doc_id % 4 * (r.doc_id % 3 > 0) == 0) for r in quality_classifier.classify(docs, model).collect() if r.doc_id >= 600)
    assert right >= 285
    assert quality_classifier.fit(docs, labels.limit(0), "good = 1") is None


def test_classifier_learns_words_of_rare_languages(spark):
    # Made up for the test: 600 English words tell the labels apart, but in Spanish only one invented insult does.
    english = [(i, prose(20, i) + "".join(f" {'zk'[i % 2]}{k}" for k in range(300)), "en", i % 2) for i in range(400)]
    spanish = [(i, prose(60, i) + " cascarrabón" * (1 - i % 2), "es", i % 2) for i in range(400, 600)]
    docs = spark.createDataFrame([*english, *spanish], "doc_id bigint, text string, lang string, good int")
    model = quality_classifier.fit(docs, docs.where("doc_id < 520").select("doc_id", "good"), "good = 1")
    got = quality_classifier.classify(docs.where("doc_id >= 520"), model).collect()
    assert sum((r.score > 0.5) == r.doc_id % 2 for r in got) >= 76


def test_classifier_scores_odd_rows(docs):
    scores = quality_classifier.classify(docs, None)
    assert scores.where(quality_classifier.is_rejected()).count() == 0 and scores.count() == docs.count()


def test_language_model_scores(docs, texts):
    got = lattice_model.score_documents(docs, "doc_id = 11", tokenizer_file()).collect()
    train = Counter(w for t in [*texts[:11], *texts[12:], texts[6], texts[6]] for w in [*(t or "").encode().lower().split(), None])
    total, distinct = sum(train.values()), len(train)
    for r in got:
        words = [*(texts[6] if r.doc_id is None else texts[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in train for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((train[w] + .1) / (total + .1 * (distinct + 1))) for w in words))
        assert np.isfinite(r.score) and r.score < 0


def test_spelling_adds_up_all_segmentations():
    inner, final = {b"a": .2, b"ab": .1}, {b"b": .3, b"ab": .05, b"bab": .01}
    ways = .1 * .05 + .1 * .2 * .3 + .2 * .01  # ab-ab, ab-a-b, a-bab
    assert lattice_model.spelling_log10(b"abab", inner, final) == pytest.approx(np.log10(ways))
    assert np.isfinite(lattice_model.spelling_log10(b"a" * 5000 + b"b", inner, final))
    shares = Counter()
    lattice_model.add_piece_shares(shares, b"abab", inner, final)
    assert shares == pytest.approx({(b"ab", False): (.005 + .006) / ways, (b"ab", True): .005 / ways, (b"a", False): (.006 + .002) / ways,
                                    (b"b", True): .006 / ways, (b"bab", True): .002 / ways})
    shares.clear()
    rare = {k: v * 1e-9 for k, v in inner.items()}
    lattice_model.add_piece_shares(shares, b"a" * 5000 + b"b", rare, final)
    assert sum(len(piece) * n for (piece, _), n in shares.items()) == pytest.approx(5001)


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ä b", "<p>é"), (2, None, "<p>é"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 100_000)]
    folder = "file://" + new_work_dir(spark, "archives").removeprefix("file:").replace("///", "/")
    written = materialize(warc_archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder), "list")
    rows = {r.page_id: r for r in warc_archives.read_archives(written, folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("revisit", 2, 5), 2: ("response", None, 5), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 100_000)}
    assert rows[5].payload == "x" * 100_000 and rows[2].payload == "<p>é"
    path = written.first().path
    with zipfile.ZipFile(path) as archive, open(path, "rb") as file:
        members = warc_archives.stored_members(file, os.path.getsize(path))
        for name, (at, length) in members.items():
            file.seek(at)
            assert file.read(length) == archive.read(name)


def test_main_text_leaves_out_boilerplate():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="sidebar"><p>Old, old, news</p></div>
        <div id=story><h1>Title</h1><p>First, with commas,\n and &amp; a <b>bold<br>word</b>.</p><p>Second, long enough to count.</p></div>
        <div class="comments"><p>I think, well, no, yes, maybe</p></div><script>if (a < b) "</p>"</script><footer>end</footer>"""
    assert main_text.extract(page) == "Title\n\nFirst, with commas, and & a bold word.\n\nSecond, long enough to count."
    assert main_text.extract("") == main_text.extract("<p>") == ""
    assert main_text.extract("<div>" * 5000 + "deep") == "deep"


def test_license_rules_need_their_sentences_in_order(spark):
    rows = [(1, "Intro.\nLicensed under the Apache License, Version 2.0.\nMore text."), (2, "All  RIGHTS reserved"), (3, "the license is nice."), (4, None),
            (5, "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License. "
                "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.")]
    got = license_rules.license_matches(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license, len(r.sentences)) for r in got} == {(1, "Apache-2.0", 1), (2, "all-rights-reserved", 1), (5, "Apache-2.0", 3)}


@pytest.mark.parametrize("page", [
    '<div class="site no-sidebar"><nav><a href=/>Home</a></nav><article>{}</article><div class="comments"><article class="comment"><p>Me, too</p></article></div></div>',
    '<div class="elementor-widget"><div>{}</div></div><footer>The end</footer>', '<form action="/"><div class="menu">Menu</div><div>{}</div></form>',
    '<p class="notice">Read this<div>{}</div>', '<ul><li class="share">Share<li class="share">Send</ul><div>{}</div>'])
def test_main_text_survives_boilerplate_names_around_it(page):
    story = ["First, with commas, and a few more words than a menu has.", "Second, long enough to count as a paragraph."]
    assert main_text.extract(page.format("".join(f"<p>{p}" for p in story))) == "\n\n".join(story)


def test_main_text_keeps_all_that_stands_beside_the_best_container():
    long = "One of many sentences, with commas, and, well, more. " * 9
    page = f"""<div><div><h1>Title</h1><p>{long}</p><p>{long}</p></div>
        Bare text with <a href=/>a link</a> in it.<h3>Close</h3><ul><li>One<li>Two</ul><blockquote>Quote</blockquote><pre>x = 1</pre>
        <table><tr><td>Cell</table><section><h2>End</h2><p>One sentence.</p></section><ul><li><a href=/>More</a><li><a href=/>Other</a></ul></div>"""
    assert main_text.extract(page).split("\n\n") == [
        "Title", long.strip(), long.strip(), "Bare text with a link in it.", "Close",
        "One", "Two", "Quote", "x = 1", "Cell", "End", "One sentence."]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer."""


def test_original_license_notices_are_found(spark):
    notices = {"Apache-2.0": APACHE, "MIT": MIT, "GPL-3.0-or-later": GPL, "BSD": BSD}
    rows = [(f"{name} {k}", text) for name, notice in notices.items() for k, text in enumerate(
        [notice, " ".join(notice.split()), "Some title\n" + notice.replace("\n", "\r\n"), "/*\n * " + notice.replace("\n", "\n * ") + "\n */"])]
    got = license_rules.license_matches(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((i, i.split()[0]) for i, _ in rows)
    assert all(any(re.search(license_rules.LIKELY, license_rules.SENTENCES[i]) for i in ids) for _, ids in license_rules.RULES)


ENDORSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse products."""
AS_IS = """

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED."""


@pytest.mark.parametrize("name, text", [
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Text. Licensed under CC BY-NC-ND 4.0."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU\n"
                     "General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0-or-later", GPL.replace("Foundation, either version 3", "Foundation; either version 2")),
    ("MIT", "Licensed under the MIT License"), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020\n\n" + MIT),
    ("MIT", "# SPDX-License-Identifier: MIT\nimport os"), ("GPL-2.0-only", "/* SPDX-License-Identifier: GPL-2.0-only */"),
    ("BSD-3-Clause", BSD + ENDORSE + AS_IS), ("BSD-2-Clause", BSD + AS_IS)])
def test_notice_gives_one_license(spark, name, text):
    got = license_rules.license_matches(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert [r.license for r in got] == [name]


def test_rollups_follow_changes_and_replays(spark, docs):
    folder = new_work_dir(spark, "totals")
    counts = token_rollups.count_tokens(docs, tokenizer_file(), "v1")
    before = materialize(counts.where("id < 8"), "counts")
    after = materialize(counts.where("id > 3").withColumn("n_tokens", counts.n_tokens * 2), "counts")
    token_rollups.commit(token_rollups.signed_changes(before.limit(0), before), folder, 1)
    for _ in range(2):
        token_rollups.commit(token_rollups.signed_changes(before, after), folder, 2)
    row, = token_rollups.totals(spark, folder).collect()
    assert (row.documents, row.tokens) == (after.count(), sum(r.n_tokens for r in after.collect()))


@pytest.mark.parametrize("operator", [
    lambda d: similarity_join.similarity_classes(d), lambda d: packing.pack_sequences(d, tokenizer_file()),
    lambda d: rule_ledger.rule_ledger(d), lambda d: decontamination.contained_items(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: quality_classifier.classify(d, None), lambda d: lattice_model.score_documents(d, "doc_id = 1", tokenizer_file()),
    lambda d: license_rules.license_matches(d), lambda d: main_text.main_texts(d, "text")])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_archive_folders_of_object_stores():
    assert [warc_archives.arrow_uri(f) for f in ("s3a://b/x", "s3n://b/x", "s3://b/x", "dbfs:/x/y", "file:///x", "/x")] == [
        "s3://b/x", "s3://b/x", "s3://b/x", "/dbfs/x/y", "file:///x", "/x"]


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc_archives, "RANGE_BYTES", 2000)
    pages = spark.createDataFrame([(i, "u", prose(100, i % 50)) for i in range(200)], "page_id bigint, url string, html string").repartition(2)
    folder = new_work_dir(spark, "archives").replace("file:/", "file:///", 1)
    written = materialize(warc_archives.write_archives(pages, folder), "archive-list")
    found = warc_archives.read_archives(written, folder)
    assert found.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert {(r.page_id, r.refers_to) for r in found.collect()} == {(i, None if i >= 150 else i % 50 + 150) for i in range(200)}


def test_no_pages_give_no_archives(spark):
    folder = new_work_dir(spark, "archives").replace("file:/", "file:///", 1)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc_archives.read_archives(materialize(warc_archives.write_archives(pages, folder), "archive-list"), folder).collect() == []
