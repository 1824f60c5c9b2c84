"""Repeated lines against a plain count of lines and documents.  All texts are made up."""

import hashlib
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from tidewatch.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows):
    """(doc_id, lines, dropped lines, what stays) of each row."""
    owner = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), 1 << 63), 1 << 62 if doc_id is None else doc_id)
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == (1 << 62 if doc_id is None else doc_id)]
        out[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    lines = [f"{w} line number {i}" for i in range(40) for w in ("a", "Ärger", "İ")]
    lines += ["", " ", "short", "ninechars", "tenletters", "  TENletters\t", " tenletters"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(12)))) for i in rng.sample(range(500), 120)]
    return [*rows, rows[3], (rows[4][0], "tenletters\nanother text of the same document"), (700, None), (701, ""),
            (702, "\n\n"), (None, "tenletters\nonly here and there"), (None, "only here and there"),
            (-5, "\n".join(["tenletters"] * 3 + [f"line {i} of a long text" for i in range(3000)])),
            (703, "\n".join(f"line {i} of a long text" for i in range(0, 3000, 2)))]


def test_repeated_lines_stay_in_the_first_document_only(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for batches in (1, 7):  # seven batches fill a level of runs more than once
        got = line_dedup.without_repeated_lines(docs, batches=batches).select("doc.doc_id", "n_lines", "n_dropped", "text")
        assert Counter(map(tuple, got.collect())) == expected(rows)
    got = {r.doc_id: r for r in line_dedup.line_digests(docs).where("doc_id >= 700").collect()}
    assert [(got[i].n_lines, got[i].n_dropped) for i in (700, 701, 702)] == [(1, 0), (1, 0), (3, 0)]
    assert got[700].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_other_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "the same line", "x", 2, None), (2, "the same line", "y", 3, None)],
                                 "doc_id long, text string, owner string, drop int, kept string")
    got = line_dedup.without_repeated_lines(docs).select("doc.*", F.col("text").alias("left")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "the same line", "x", 2, None, "the same line"),
                                       (2, "the same line", "y", 3, None, "")]
    assert line_dedup.line_digests(docs.where("doc_id > 5")).count() == 0


def test_full_levels_are_compacted(spark):
    seen = line_dedup.SeenLines(spark, fanout=2)
    for i in range(6):
        batch = spark.createDataFrame([(i, f"line of batch {i}\nline of every batch")], "doc_id long, text string")
        assert seen.add(line_dedup.line_hashes(batch)).count() == (i > 0)
    assert [len(level) for level in seen.levels] == [0, 1, 1]
    assert sum(run.count() for run in seen.runs()) == 7
