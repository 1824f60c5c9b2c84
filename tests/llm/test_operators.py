"""The corpus operators against brute force, exact round trips and held-out accuracy.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, exact_dedup, language, licenses, mixture, quality, revisits, tokens, toxicity

DOCS = "doc_id long, text string, source string, lang string"


def some_words(rng, n, vocabulary=400):
    return [f"word{rng.randrange(vocabulary)}" for _ in range(n)]


def test_exact_duplicates_with_honest_and_with_clashing_digests(spark):
    rng = random.Random(1)
    long = " ".join(some_words(rng, 9000))
    texts = [None, "", "a", "a", "A", long, long, long[:-1] + "x", "x" + long, "é" * 70000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(6, long)], "doc_id long, text string")
    groups = {}
    for i, t in [*enumerate(texts), (6, long)]:
        groups.setdefault(t or "", []).append(i)
    for size in (16, 1):  # one-byte digests make different chunks clash
        got = exact_dedup.exact_duplicates(docs, size).collect()
        assert len(got) == len(texts) + 1 and sum(r.kept for r in got) == len(groups)
        for r in got:
            text = texts[r.doc_id] or ""
            assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.without_duplicates(docs).collect()) == sorted(map(max, groups.values()))


def test_chunks_give_the_text_back():
    rng = random.Random(2)
    for text in (b"", b"a" * 100000, bytes(rng.randrange(256) for _ in range(50000))):
        found = exact_dedup.chunks(text)
        assert b"".join(found) == text and all(len(c) <= exact_dedup.MAX_CHUNK for c in found)


def test_benchmark_items_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    items = [some_words(rng, n) for n in (6, 15, 40, 57, 120, 400)]
    rows, expected = [], set()
    for i, item in enumerate(items):
        edited = list(item)
        if len(item) > 50:
            edited[len(item) // 2] = "changed"
        for body in (item, edited):
            rows.append((len(rows), " ".join(some_words(rng, 90) + [w.upper() + "," for w in body] + some_words(rng, 50))))
            expected.add((len(rows) - 1, i))
        rows.append((len(rows), " ".join(some_words(rng, 90) + item[:len(item) // 3] + some_words(rng, 50))))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(77, None), (78, "of the")],
                                      "item_id long, text string")
    got = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and {r.first_word for r in got if r.similarity == 1} == {90}
    kept = decontamination.without_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in expected} | {900, 901}
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_whatever_was_edited():
    rng = random.Random(11)

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    def best(document, item):
        """Of all item-sized windows, also those over the document's ends."""
        found = [0]
        for start in range(5 - len(item), len(document) - 4):
            a, b = shingles(document[max(start, 0):start + len(item)]), shingles(item)
            found.append((a & b).total() / (a | b).total())
        return max(found)

    def hashed(words):
        return decontamination.plain_hashes(" ".join(words))

    ends = some_words(rng, 30)
    middle = some_words(rng, 49)
    cases = [(ends, ["x", *ends[1:-1], "y"], 24 / 28), (middle, middle[:24] + ["x"] + middle[25:], 0.8)]
    for _ in range(600):
        item = some_words(rng, rng.randrange(5, 90), rng.choice([2, 4, 400]))
        copy = list(item)
        for _ in range(rng.randrange(4)):
            at = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
            copy[at:at + rng.randrange(2)] = rng.choice([[], ["x"], ["x", "y"]])
            copy = copy or ["x"]
        cases.append((item, copy, None))
    leaked = 0
    for item, copy, similarity in cases:
        before, after = (20 if similarity else rng.choice([0, 20]) for _ in range(2))
        document = some_words(rng, before) + copy + some_words(rng, after)
        want = best(document, item)
        assert similarity is None or want == similarity
        got = list(decontamination.ItemIndex({7: hashed(item)}, 0.8).leaks([hashed(some_words(rng, 9)), hashed(document)])
                   if len(document) > 4 else [])
        assert [(d, i, s) for d, i, s, _, _ in got] == ([(1, 7, want)] if want >= 0.8 else [])
        leaked += len(got)
    assert 100 < leaked < len(cases) - 100


def test_mixture_meets_targets_within_limits(spark):
    rng = random.Random(4)
    sizes = {"a": 50, "b": 400, "c": 3, None: 60, "d": 0}
    rows = [(i, " ".join(["w"] * rng.randrange(1, 80)) if s != "d" else None, s)
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(max(1, n)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mixture(docs).collect()
    own = {s: sum(len(t.split()) for _, t, x in rows if x == s and t) for s in sizes}
    left, target, open_ = 1.5 * sum(own.values()), {}, dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1], strict=True))
    while True:
        over = [s for s in open_ if left * open_[s] / sum(open_.values()) >= 2 * own[s]]
        if not over:
            break
        for s in over:
            target[s] = 2 * own[s]
        left -= sum(2 * own[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s in sizes:
        mine = [r for r in got if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == own[s] and r.taken <= 2 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 0.5
    assert sorted(map(str, got)) == sorted(map(str, mixture.mixture(docs.repartition(5)).collect()))


def test_spliced_token_counts_are_those_of_the_whole_text():
    rng = random.Random(5)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counter = tokens.ChunkedCounter(file.read(), chunk=300, overlap=20)
    texts = ["日本語" * 300, " " * 2000, "a" * 1500 + " b" * 300, "▁ a▁▁ b" * 200, "🎉 é\n\t x" * 150]
    texts += ["".join(rng.choices("ab é▁  \n日", k=1500)) for _ in range(30)]
    for text in map(str.encode, texts):
        assert counter.count_all([text]) == [len(counter.model.encode(text))]


def test_gradients_of_the_byte_network():
    tagger = language.ByteTagger(["a", "b", "c"], 3)
    for name in ("inputs", "recurrent", "output", "output_bias"):
        setattr(tagger, name, getattr(tagger, name).astype(float))
    rows, used, _ = language.windows([b"hello world", b"abc"], 12)
    labels = np.array([0, 2])
    for values, slopes in zip(tagger.parameters, tagger.gradients(rows, used, labels)[1], strict=True):
        at = np.unravel_index(np.argmax(np.abs(slopes)), slopes.shape)
        around = []
        for step in (1e-3, -2e-3):
            values[at] += step
            around.append(tagger.gradients(rows, used, labels)[0])
        values[at] += 1e-3
        assert (around[0] - around[1]) / 2e-3 == pytest.approx(slopes[at], rel=0.02, abs=1e-4)


def test_classifiers_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    extra = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                                 "lang", "source", "n_chars")
    for made, label, least in ((quality.quality_scores(docs.union(extra), labels), "quality", 0.97),
                               (toxicity.toxicity_scores(docs.union(extra), labels), "toxic", 0.88)):
        assert made.count() == docs.count() + 1 and made.where("score between 0 and 1").count() == docs.count() + 1
        right = made.where("held_out").join(labels, "doc_id").agg(F.avg((F.col(label) == F.col("predicted")).cast("int")))
        assert right.first()[0] >= least
    found = language.languages(docs.union(extra))
    assert found.where("doc_id = -1").first().lang_pred == "und"
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.97


def test_every_language_is_learned_from(spark):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.expr(
        "case when id % 15000 = 7 then 'rare' when id % 100 = 1 then 'some' when id % 3 = 0 then 'a' else 'b' end").alias("lang"))
    got = {r.lang: r["count"] for r in language.sample_of_languages(docs, 400).groupBy("lang").count().collect()}
    assert got["rare"] == 2 and got["some"] == 25 and got["b"] > got["a"] > 25 and sum(got.values()) == 400
    by_hash = docs.where("lang in ('a', 'b')").orderBy(F.xxhash64("doc_id")).limit(400)
    assert not by_hash.exceptAll(language.sample_of_languages(docs.where("lang in ('a', 'b')"), 400)).count()
    assert language.sample_of_languages(docs, 2).select("lang").distinct().count() == 4
    texts = docs.where("doc_id < 9000").withColumn("text", F.when(F.col("doc_id") == 7, "zzz zz").otherwise("some words"))
    assert "rare" in language.learn_languages(texts, 40).languages


def test_licence_rules():
    known = licenses.Known()
    s = licenses.SENTENCES
    full = "\n".join(["MIT License", "Copyright (c) somebody", s["mit-grant"].replace("software and", "software\nand"),
                      s["mit-notice"], "The software is provided as is.", s["mit-liability"]])
    assert [(m[0], m[3]) for m in licenses.licences(full.encode(), known)] == [("MIT", 3)]
    text = "Some words\nReleased under the MIT License.\nMore. Licensed under CC BY-NC 4.0. This is MIT."
    assert [m[0] for m in licenses.licences(text.encode(), known)] == ["MIT", "CC-BY-NC-4.0"]
    assert licenses.licences(b"", known) == [] == licenses.licences(s["mit-notice"].encode(), known)


def test_licence_notices_as_they_are_written():
    apache = """#  Copyright 2020 somebody. All rights reserved.
#
#  Licensed under the Apache License, Version 2.0 (the "License");
#  you may not use this file except in compliance with the License.
#  You may obtain a copy of the License at
#      http://www.apache.org/licenses/LICENSE-2.0"""
    known = licenses.Known()
    for text, want in [
        (apache, [("Apache-2.0", 3)]),
        ("// SPDX-License-Identifier: MIT\nint x;", [("MIT", 1)]),
        ("SPDX-License-Identifier: GPL-2.0+ OR BSD-3-Clause", [("GPL-2.0-or-later", 1), ("BSD-3-Clause", 1)]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", [("MIT", 1)]),
        ("It is released under the terms of the GNU General Public License, version 3, or (at your option) any later version.",
         [("GPL-3.0-or-later", 1)]),
        ("The end. All rights reserved.", [(licenses.RESERVED, 1)]),
        ("This is not licensed under the MIT License. Licensed under mitigating terms.", []),
    ]:
        assert [(m[0], m[3]) for m in licenses.licences(text.encode(), known)] == want
    first, end = licenses.licences("é. Released under CC BY 4.0.".encode(), known)[0][1:3]
    assert "é. Released under CC BY 4.0.".encode()[first:end] == b"Released under CC BY 4.0"


def test_licence_sentences_count_only_as_a_whole():
    known = licenses.Known()
    gnu = """This {0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2}General Public License as published by
 * the Free Software Foundation{3} either version {4} of the License, or
 * (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of"""
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
    for text, want in [
        (gnu.format("program", ";", "", ";", 2), [("GPL-2.0-or-later", 2)]),
        (gnu.format("program", ":", "", ",", 3), [("GPL-3.0-or-later", 2)]),
        (gnu.format("library", ";", "Lesser ", ";", 2.1), [("LGPL-2.1-or-later", 2)]),
        (gnu.format("program", ":", "Affero ", ",", 3), [("AGPL-3.0-or-later", 2)]),
        ("This program is free software. It costs nothing.", []),
        (mpl + "2.0. If a copy", [("MPL-2.0", 1)]),
        (mpl + "1.1.\n\n2.0\n\n", []),
        ("Changes\n\n2.0\n\nNew colours.\n\n1.0\n\n0\n", []),  # a changelog made up for the test
    ]:
        assert [(m[0], m[3]) for m in licenses.licences(text.encode(), known)] == want


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(7)
    rows = [(f"r{i}", rng.choice(["response", "revisit", "revisit"]), rng.choice(["http://A.org/x/", "https://www.a.org/x#t"]),
             rng.randrange(200) * 600, {"etag": f'"{rng.randrange(2)}"', "content-length": str(i)}, f"d{i}") for i in range(150)]
    rows += [("lone", "revisit", "http://b.org", 5, None, None), ("null", "revisit", None, 5, {}, None)]
    captures = spark.createDataFrame(rows, "record_id string, record_type string, url string, t long, "
                                           "headers map<string,string>, payload_digest string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("t"))).collect()}
    assert set(got) == {r[0] for r in rows if r[1] == "revisit"}
    for name, _, _, t, headers, _ in (r for r in rows if r[1] == "revisit"):
        earlier = [r for r in rows[:150] if r[1] == "response" and r[3] < t] if name.startswith("r") else []
        want = max(earlier, key=lambda r: (r[3], r[0]), default=None)
        assert got[name].refers_to == (want and want[0])
        outcome = "missing" if not want else "resolved" if want[4]["etag"] == headers["etag"] else "changed"
        assert got[name].outcome == outcome
        if outcome == "resolved":
            assert got[name].headers == want[4] and got[name].payload_digest == want[5]


def test_quality_is_learned_from_every_labelled_document(spark):
    # made-up texts for the test: few good documents among many bad ones, in several groups
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "Plain words, in good order.")
                                    .otherwise("<b>$$ 77 {x}</b>").alias("text"))
    labels = docs.select("doc_id", F.col("text").startswith("Plain").cast("int").alias("quality"))
    groups = quality.labelled_groups(docs, labels, 200)
    able = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)
    total, good = quality.over_groups(groups, lambda _, rows, marks, own: np.array([own.sum(), marks[own].sum()]))
    assert groups.count() > 5 and (total, good) == (able.count(), able.where("quality = 1").count())
    assert all(set(r.labels) == {0, 1} for r in groups.collect())
    scores = quality.quality_scores(docs, labels, 200).join(labels, "doc_id")
    assert scores.where("predicted != quality").count() == 0


def test_quality_pairs_differ_and_leave_no_document_out():
    labels = np.arange(400) % 2
    better, worse = quality.pairs_of(labels, 3)
    assert set(better) | set(worse) == set(range(400)) and labels[better].all() and not labels[worse].any()
    assert len(set(zip(better.tolist(), worse.tolist()))) > 30_000  # of 40,000
