"""The text operators against brute force, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklens.llm import archives, bpe, decontamination, grouping, language, licenses, near_duplicates, passages, queries, simhash, token_files, toxicity
from ticklens.llm.components import components
from ticklens.llm.storage import stored
from ticklens.llm.text import utf8

DOCS = "doc_id long, text string, lang string, key string, kept string, spans string"
ODD = [None, "", " ", "\n\n", "é", "0 1 2", "x" * 3000, "one two", "one two"]


def _words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, langs=None):
    """Documents with ids, a null id, and further columns whose names operators use themselves."""
    rows = [(i if i != 5 else None, t, (langs or [None] * len(texts))[i], "k", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    base = [_words(i, 120) for i in range(8)]
    edited = base[0].split()
    edited[60] = "changed"
    shared = _words(99, 60)
    return [*ODD, *base, " ".join(edited), base[1], base[2] + " " + shared, shared + " " + base[3], "tick tock " * 300]


def _tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, name).read_text(encoding="utf-8")


def test_near_duplicates_equal_all_pairs(spark, texts):
    found = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    ids = [i if i != 5 else None for i in range(len(texts))]
    least = {r: min((d for d, q in zip(ids, root, strict=True) if q == r and d is not None), default=None) for r in root}
    expected = [(d, len(s), least[r]) for d, s, r in zip(ids, sets, root, strict=True)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_links_are_transitive_and_blocks_lose_none(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_TOKENS", 100)
    chain = _words(5, 200).split()
    versions = []
    for i in range(12):
        chain[15 * i] = f"edit{i}"
        versions.append(" ".join(chain))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (7, 7)], "a long, b long")
    assert dict(map(tuple, components(edges).collect())) == {i: 0 for i in range(1, 21)} | {51: 50}


@pytest.mark.parametrize("task_bytes", [passages.TASK_BYTES, 500])
def test_repeated_passages_equal_a_count_of_all_windows(spark, texts, monkeypatch, task_bytes):
    monkeypatch.setattr(passages, "TASK_BYTES", task_bytes)
    found = {r.kept_id: r for r in passages.remove_repeats(_docs(spark, texts).withColumn("kept_id", F.coalesce("doc_id", F.lit(5)))).collect()}
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 199):
            if count[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert bytes(found[i].kept) == bytes(np.frombuffer(d, np.uint8)[~gone]), i
        assert found[i].n_removed == gone.sum()


@pytest.mark.parametrize("period", [1, 63, 64, 100, 136, 137, 138, 199, 200, 201, 330])
def test_stretches_that_repeat_themselves_are_marked(period):
    rng = random.Random(period)
    for size in (period + 200, 3 * period + 200):
        for lead in range(0, 260, 13):
            line = bytes(rng.choices(b"abcdefgh", k=period))
            data = np.frombuffer(bytes(rng.choices(b"klmnop", k=lead)) + (line * (size // period + 1))[:size], np.uint8)
            _, first, windows, gram, _, again = passages.stretches(data, np.array([0, len(data)]))
            shared = Counter(gram.tolist())
            met = np.zeros(len(data), bool)
            for at, n, g, twice in zip(first, windows, gram.tolist(), again, strict=True):
                met[at : at + n] = twice or shared[g] > 1
            count = Counter(bytes(data[i : i + 200]) for i in range(len(data) - 199))
            assert all(met[i] for i in range(len(data) - 199) if count[bytes(data[i : i + 200])] > 1)


def test_lines_repeated_within_one_text(spark):
    texts = [(_words(period + times, 60)[: period - 1] + "\n") * times for period in (136, 137, 138) for times in (3, 10)]
    rows = passages.remove_repeats(_docs(spark, texts).withColumn("at", F.coalesce("doc_id", F.lit(5)))).collect()
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in rows:
        t = texts[row.at]
        gone = {k for i in range(len(t) - 199) if count[t[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert gone and row.n_removed == len(gone)
        assert bytes(row.kept).decode() == "".join(c for k, c in enumerate(t) if k not in gone)


def test_suffixes_are_in_order():
    data = np.frombuffer("".join(random.Random(1).choices("ab", k=900)).encode(), np.uint8)
    at = np.arange(0, 880, 3)
    order = passages.Suffixes(data, passages.PrefixHashes(data), at, np.full(len(at), len(data))).order()
    assert [bytes(data[at[i] :]) for i in order] == sorted(bytes(data[a:]) for a in at)


def test_benchmark_passages(spark, texts):
    item = " ".join(texts[10].split()[30:45])
    benchmark = spark.createDataFrame([(7, item), (8, "nowhere else to be found in any of these"), (9, None), (10, "Tick TOCK")], "item_id long, text string")
    rows = decontamination.find_passages(_docs(spark, texts), benchmark).collect()
    hits = {r.doc_id: (r["items"], [tuple(s) for s in r.spans]) for r in rows if r["items"]}
    assert hits == {10: (["7"], [(30, 45)]), 18: (["7"], [(30, 45)]), len(texts) - 1: (["10"], [(0, 600)])}
    assert len(rows) == len(texts)
    loose = spark.createDataFrame([(1, " ".join(reversed(item.split()[:10])))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_passages(_docs(spark, texts), loose, distance=10).collect() if r["items"]} == {10, 18}


@pytest.mark.parametrize("part_chars", [decontamination.PART_CHARS, 300])
def test_passages_equal_a_search_word_by_word_also_in_parts(spark, part_chars):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.choice([0, 2, 9, 40]))) for _ in range(40)] + [None, "", "?!", "A b, a-B"]
    items = [" ".join(rng.choices("ab", k=rng.choice([1, 3, 6, 9]))) for _ in range(12)] + [None, "--", "a b a b"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = Counter()
    for i, text in enumerate(texts):
        words, hit, found = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for number, item in enumerate(items):
            sought = re.findall("[a-z]+", (item or "").lower())
            for window in [sought[k : k + 5] for k in range(max(1, len(sought) - 4))] if sought else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(number))
        expected[i // 2, len(words), tuple(sorted(hit)), tuple(sorted(found))] += 1
    rows = decontamination.find_passages(docs, benchmark, window=5, part_chars=part_chars).collect()
    for row in rows:
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:], strict=False))
    assert Counter((r.doc_id, r.n_words, tuple(w for s in r.spans for w in range(s.start, s.end)), tuple(r["items"])) for r in rows) == expected


def test_byte_pairs_match_the_library(spark, texts):
    definition = _tokenizer("byte_bpe_50k.json")
    strange = [*texts, "a<|endoftext|> b", "it's  3\t 'LL  x", "日本語 😀"]
    rows = bpe.decode(bpe.encode(_docs(spark, strange), definition), definition).collect()
    whole = Tokenizer.from_str(definition)
    assert Counter((tuple(r.ids), r.decoded) for r in rows) == Counter((tuple(whole.encode(t or "", add_special_tokens=False).ids), t or "") for t in strange)


def test_token_files_round_trip(spark, texts, tmp_path):
    definition = _tokenizer("word_bpe_49k.json")
    token_files.write_tokens(_docs(spark, texts), definition, 2, str(tmp_path / "t"))
    rows = token_files.with_starts(token_files.read_tokens(spark, str(tmp_path / "t"), definition), token_files.shard_starts(spark, str(tmp_path / "t"))).orderBy("start").collect()
    order = [5, *(i for i in range(len(texts)) if i != 5)]
    whole, start = Tokenizer.from_str(definition), 0
    for i, row in zip(order, rows, strict=True):
        ids = [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert [r.doc_id for r in token_files.read_tokens(spark, str(tmp_path / "t"), definition, only=[9]).collect()] == [9]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "fghij"}
    texts = [_words(i, 40, letters["aa" if i % 2 else "bb"]) for i in range(60)] + [None, "12 34", ""]
    langs = ["aa" if i % 2 else "bb" for i in range(60)] + ["aa", None, "bb"]
    docs = _docs(spark, texts, langs)
    found = language.identify(docs.where("doc_id >= 30"), language.learn(docs.where("doc_id < 30"))).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == langs[30:60] + ["und"] * 3


def test_toxicity_of_held_out_texts():
    texts = [_words(i, 50) + (" zzbadword" if i % 3 == 0 else "") for i in range(240)]
    toxic = np.array([i % 3 == 0 for i in range(240)], float)
    network = toxicity.train(texts[:180], toxic[:180], np.array(["aa"] * 180))
    scores = network.logits(*toxicity.features(*utf8(pa.array([*texts[180:], "", None]))))
    assert ((scores[:-2] >= 0) == toxic[180:]).mean() > 0.95
    assert np.isfinite(scores).all()


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE_TEXTS", 700)
    texts = [f"only{i} " + _words(i, 12) + (" zzbadword" if i % 3 == 0 else "") for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "aa", int(i % 3 == 0)) for i, t in enumerate(texts)] + [(None, None, None, 0), (1, "unlabelled", "bb", None)], "doc_id long, text string, lang string, toxic int")
    network = toxicity.learn(docs)
    words = toxicity.features(*utf8(pa.array([f"only{i}" for i in range(2000)])))[0]
    assert network.languages.shape[1] == 1 and (network.languages[words].max(axis=1) > network.languages.min()).all()
    rows = toxicity.score(docs.where("toxic is not null"), network).select("toxic", "toxicity").collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in rows]) > 0.98
    assert {r.toxicity for r in toxicity.score(docs, toxicity.learn(docs.where("toxic is null"))).collect()} == {0.5}


def test_fingerprints(spark, texts):
    rows = simhash.fingerprint(_docs(spark, texts)).where("doc_id is not null")
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows.collect()}
    assert prints[7] == prints[8]
    near = {(r.doc_id, int(r.fingerprint, 16)) for r in simhash.within(rows.where("doc_id in (9, 17)"), rows, 40).collect()}
    assert near == {(a, p) for a in (9, 17) for p in prints.values() if bin(p ^ prints[a]).count("1") <= 40}


def test_every_fingerprint_within_the_radius_is_found(spark):
    rng = random.Random(8)
    start = [rng.getrandbits(256) for _ in range(6)]
    flipped = lambda x: x ^ sum(1 << bit for bit in rng.sample(range(256), rng.randrange(20)))
    prints = start + [flipped(x) for x in start for _ in range(60)]
    rows = spark.createDataFrame([(k, f"{x:064x}") for k, x in enumerate(prints)] + [(None, None)], "doc_id long, fingerprint string")
    for radius in (0, 1, 7, 15):
        near = sorted((r.doc_id, int(r.fingerprint, 16), r.distance) for r in simhash.within(rows.where("doc_id < 6"), rows, radius).collect())
        assert near == sorted((a, p, bin(p ^ start[a]).count("1")) for a in range(6) for p in set(prints) if bin(p ^ start[a]).count("1") <= radius)


def test_keys_of_queries_are_not_sent_through_the_driver(spark):
    prints = spark.range(40).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("fingerprint"))
    near = simhash.within(prints, prints, 15)
    assert {(r.doc_id, r.distance) for r in near.collect()} == {(k, 0) for k in range(40)}
    joins = [line for line in near._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_tables_with_long_lists_are_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(grouping, "SMALL_ITEMS", 100)
    rows = spark.range(20).withColumnRenamed("id", "key")
    for length, kind in ((3, "BroadcastHashJoin"), (30, "SortMergeJoin")):
        other = stored(rows.where("key < 10").withColumn("items", F.sequence(F.lit(1), F.lit(length))), "lists")
        joined = grouping.join_small(rows, other, "key", "left")
        assert sum(len(r["items"] or ()) for r in joined.collect()) == 10 * length
        assert kind in joined._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_match_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(grouping, "SMALL_ITEMS", 5)
    rows = spark.createDataFrame([(k % 40 if k % 7 else None, k) for k in range(120)], "key long, value long")
    other = spark.createDataFrame([(k, f"n{k}") for k in [*range(30, 50), 33, None]], "key int, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined = grouping.join_small(rows, other, "key", how)
        plain = rows.join(other, "key", how)
        assert joined.columns == plain.columns
        assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert "Join LeftSemi, " in plan and (how in ("inner", "left_semi") or "Join LeftAnti, " in plan) and "getbit" in plan.lower()


def test_labels_come_to_the_texts(spark, monkeypatch, tmp_path):
    _docs(spark, ["some words", "other words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(3)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    plans = []
    learn = toxicity.learn
    monkeypatch.setattr(toxicity, "learn", lambda labelled: plans.append(labelled._jdf.queryExecution().executedPlan().toString()) or learn(labelled))
    monkeypatch.setattr(queries, "HELD_OUT", "doc_id = 1")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert queries.toxicity_scores(spark, str(tmp_path)).count() == 3
    finally:
        spark.conf.set(threshold, before)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def test_licenses(spark):
    mit = next(s for name, kind, s in licenses.RULES if (name, kind) == ("MIT", "text"))
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", f"{mit[0]}:\n\n{mit[1]}.")
    texts = ["Some words.\nReleased under the MIT License.\nMore", wrapped, f"{mit[1]}.\n\n{mit[0]}.", "no licence here", None, "Licensed under the Apache License, Version 2.0."]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.licenses, r.kinds) for r in rows] == [(["MIT"], ["notice"]), (["MIT"], ["text"]), ([], []), ([], []), ([], []), (["Apache-2.0"], ["notice"])]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
THIRD = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_published_license_headers(spark):
    lesser = GPL2.replace("This program", "This library").replace("GNU General", "GNU Lesser General").replace("version 2 ", "version 2.1 ")
    headers = {
        APACHE: "Apache-2.0",
        GPL2: "GPL-2.0",
        GPL3: "GPL-3.0",
        GPL3.replace("This program", "Example"): "GPL-3.0",
        lesser: "LGPL-2.1",
        GPL3.replace("GNU General", "GNU Lesser General"): "LGPL-3.0",
        GPL3.replace("GNU General", "GNU Affero General"): "AGPL-3.0",
        BSD.format(""): "BSD-2-Clause",
        BSD.format(THIRD.format("the copyright holder")): "BSD-3-Clause",
        BSD.format(THIRD.format("Example Inc.")): "BSD-3-Clause",
    }
    notices = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "/* SPDX-License-Identifier: BSD-2-Clause */": "BSD-2-Clause",
        "Distributed under the terms of the GNU Affero General Public License v3.0 or later.": "AGPL-3.0",
        "It is not released under the MIT License.": None,
    }
    marked = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    cases = [(f"{start}{shape(text)}{end}", name, "text") for text, name in headers.items() for start, shape, end in (("Copyright 2020 Example\n\n", str, "\n\nMore"), ("#!/bin/sh\n#\n", lambda t: marked(t, "#"), "\n\nexit"), ("/*\n", lambda t: marked(t, " *"), "\n */\nint x;"))]
    cases += [(f"Words.\n{text}\nMore", name, "notice") for text, name in notices.items()]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(cases)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.licenses, r.kinds) for r in rows] == [([name], [kind]) if name else ([], []) for _, name, kind in cases]


def test_archives_of_both_versions(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + b"<p>" * 500
    blocks = {"1": b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n", "2": b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
    files = []
    for version, block in blocks.items():
        more = "" if version == "1" else "200 - - 0 x.arc "
        head = f"filedesc://x 0.0.0.0 19990102030405 text/plain {len(block)}\n".encode() + block + b"\n"
        body = b"".join(f"http://a.example/{i} b 192.0.2.1 19990102030405 text/html {more}{len(page)}\n".encode() + page + b"\n" for i in range(2))
        files.append((f"{version}.arc", gzip.compress(head + body) if version == "2" else head + body))
    records = archives.parse_arc(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.with_revisits(records, "url"), str(tmp_path / "w"))
    rows = archives.read_warc(spark, str(tmp_path / "w")).collect()
    kept = [r for r in rows if r.record_type == "response"]
    assert len(rows) == 4 and len(kept) == 1 and kept[0].url == "http://a.example/1 b" and kept[0].date == "1999-01-02T03:04:05Z"
    assert {r.refers_to_id for r in rows if r.record_type == "revisit"} == {kept[0].record_id}
    assert {r.payload_digest for r in rows} == {hashlib.sha1(b"<p>" * 500).hexdigest()}
    with pytest.raises(ValueError):
        list(archives.arc_records(files[0][1][:-50]))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(empty), passages.remove_repeats(empty), decontamination.find_passages(empty, items), licenses.scan_licenses(empty), simhash.fingerprint(empty)):
        assert result.count() == 0
    assert all(not r["items"] for r in decontamination.find_passages(_docs(spark, ODD), items).collect())
